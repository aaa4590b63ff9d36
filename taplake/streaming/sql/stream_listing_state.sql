-- Each listing's latest values and the days on which it was seen.
-- uses: silver_current
WITH seen AS (
    SELECT id, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen,
           count(DISTINCT ingest_date) AS days_seen
    FROM bronze_records
    GROUP BY id
)
SELECT id, name, brewery_type, country, first_seen, last_seen, days_seen
FROM silver_current JOIN seen USING (id)
