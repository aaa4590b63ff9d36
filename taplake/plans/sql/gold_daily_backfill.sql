-- Each day's gold counts and their change since the day before.
-- uses: conformed_bronze
WITH counts AS (
    SELECT ingest_date, brewery_type, country, state, city, count(*)::INT AS breweries_count
    FROM (SELECT DISTINCT * EXCLUDE (record_id, feed_id, loaded_at) FROM conformed_bronze)
    GROUP BY ALL
)
SELECT today.*,
       CASE WHEN today.ingest_date - 1 IN (SELECT ingest_date FROM counts)
            THEN today.breweries_count - coalesce(earlier.breweries_count, 0) END AS count_change
FROM counts today LEFT JOIN counts earlier
  ON earlier.ingest_date = today.ingest_date - 1
 AND earlier.brewery_type IS NOT DISTINCT FROM today.brewery_type
 AND earlier.country IS NOT DISTINCT FROM today.country
 AND earlier.state IS NOT DISTINCT FROM today.state
 AND earlier.city IS NOT DISTINCT FROM today.city
