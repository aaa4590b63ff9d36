-- Each day's failures of the six business rules.
WITH judged AS (
    SELECT ingest_date,
           id <> '' AS id_present,
           id IS NULL OR count(*) OVER (PARTITION BY id, feed_id, ingest_date) = 1 AS id_unique,
           brewery_type IN (
               'micro', 'brewpub', 'planning', 'closed', 'regional',
               'contract', 'taproom', 'large', 'nano', 'proprietor', 'bar') AS known_type,
           (latitude IS NULL) = (longitude IS NULL) AS coordinates_paired,
           street IS NOT DISTINCT FROM address_1 AS street_matches,
           website_url IS NULL OR website_url ILIKE 'http://%' OR website_url ILIKE 'https://%' AS url_scheme
    FROM (SELECT DISTINCT * FROM bronze_records)
)
SELECT ingest_date, rule_name, count(*) AS checked, count(*) FILTER (kept IS NOT TRUE) AS failed,
       failed * 100 <= checked AS passed
FROM judged
UNPIVOT INCLUDE NULLS (kept FOR rule_name IN (
    id_present, id_unique, known_type, coordinates_paired, street_matches, url_scheme))
GROUP BY ingest_date, rule_name
