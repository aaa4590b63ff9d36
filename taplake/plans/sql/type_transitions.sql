-- Changes of brewery type per day and country.
-- uses: conformed_bronze
WITH daily AS (
    SELECT * FROM conformed_bronze
    WHERE id IS NOT NULL AND brewery_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, ingest_date ORDER BY record_id DESC) = 1
), steps AS (
    SELECT *, lag(brewery_type) OVER (PARTITION BY id ORDER BY ingest_date) AS from_type FROM daily
)
SELECT ingest_date, country, from_type, brewery_type AS to_type, count(*) AS listings
FROM steps
WHERE from_type <> brewery_type
GROUP BY ALL
