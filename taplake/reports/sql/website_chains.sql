-- The website hosts that three or more listings share.
-- uses: silver_current
WITH hosts AS (
    SELECT *, regexp_replace(lower(trim(website_url, ' ')), '^https?://', '') AS without_scheme,
           regexp_replace(regexp_replace(without_scheme, '^www\.', ''), '(?s)[/?#:].*', '') AS host
    FROM silver_current
)
SELECT host, count(*) AS listings, count(DISTINCT (country, state, city)) AS cities,
       count(DISTINCT country) AS countries, count(*) FILTER (brewery_type = 'closed') AS closed
FROM hosts
WHERE host <> ''
GROUP BY host
HAVING count(*) >= 3
