-- The twenty listings of each country with the smallest lots.
-- uses: silver_current
SELECT id, name, brewery_type, country, count(*) OVER (PARTITION BY country) AS country_listings,
       country_listings / least(country_listings, 20) AS weight
FROM silver_current
QUALIFY row_number() OVER (PARTITION BY country ORDER BY sha256('42:' || id)) <= 20
