-- The true numbers behind the estimated listings per country, daily and to date.
-- uses: conformed_bronze
SELECT DISTINCT country, ingest_date,
       count(DISTINCT id) OVER (PARTITION BY country, ingest_date) AS day_listings,
       count(DISTINCT id) OVER (PARTITION BY country ORDER BY ingest_date) AS to_date_listings
FROM conformed_bronze
WHERE id IS NOT NULL
