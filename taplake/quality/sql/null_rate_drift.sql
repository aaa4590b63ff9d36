-- Each field's daily null rate beside that of the previous archived day.
-- uses: bronze_values
WITH rates AS (
    SELECT ingest_date, field_name, count(*) AS records, count(*) - count(raw) AS null_count,
           null_count / records AS null_rate
    FROM (SELECT DISTINCT * FROM bronze_values)
    GROUP BY ingest_date, field_name
)
SELECT *, lag(null_rate) OVER (PARTITION BY field_name ORDER BY ingest_date) AS previous_rate,
       coalesce(abs(null_rate - previous_rate) > 0.05 + 1e-15, false) AS drifted
FROM rates
