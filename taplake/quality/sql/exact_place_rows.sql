-- The true number of raw rows in each cleaned place.
-- uses: conformed_bronze
SELECT country, state, city, count(*) AS row_count
FROM conformed_bronze
GROUP BY ALL
