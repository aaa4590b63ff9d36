-- The true numbers behind the estimated distinct values per day and field.
-- uses: bronze_values
SELECT ingest_date, field_name, count(raw) AS non_null, count(DISTINCT raw) AS distinct_values
FROM bronze_values
GROUP BY ALL
