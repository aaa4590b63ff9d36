-- The listings that differ between successive snapshots of a feed.
-- uses: conformed_bronze
WITH steps AS (
    SELECT *, lag(ingest_date) OVER (PARTITION BY feed_id ORDER BY ingest_date) AS previous_date
    FROM (SELECT DISTINCT feed_id, ingest_date FROM bronze_records)
    QUALIFY previous_date IS NOT NULL
), listed AS (
    SELECT * FROM conformed_bronze
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, ingest_date, id ORDER BY record_id DESC) = 1
), later AS (
    SELECT * FROM steps JOIN listed USING (feed_id, ingest_date)
), earlier AS (
    SELECT * FROM steps JOIN (SELECT * RENAME (ingest_date AS previous_date) FROM listed) USING (feed_id, previous_date)
), compared AS (
    SELECT feed_id, ingest_date, id, previous_date,
           CASE WHEN earlier.record_id IS NULL THEN 'added'
                WHEN later.record_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           concat_ws(',',
               if(later.address_1 IS DISTINCT FROM earlier.address_1, 'address_1', NULL),
               if(later.address_2 IS DISTINCT FROM earlier.address_2, 'address_2', NULL),
               if(later.address_3 IS DISTINCT FROM earlier.address_3, 'address_3', NULL),
               if(later.brewery_type IS DISTINCT FROM earlier.brewery_type, 'brewery_type', NULL),
               if(later.city IS DISTINCT FROM earlier.city, 'city', NULL),
               if(later.country IS DISTINCT FROM earlier.country, 'country', NULL),
               if(later.latitude IS DISTINCT FROM earlier.latitude, 'latitude', NULL),
               if(later.longitude IS DISTINCT FROM earlier.longitude, 'longitude', NULL),
               if(later.name IS DISTINCT FROM earlier.name, 'name', NULL),
               if(later.phone IS DISTINCT FROM earlier.phone, 'phone', NULL),
               if(later.postal_code IS DISTINCT FROM earlier.postal_code, 'postal_code', NULL),
               if(later.state IS DISTINCT FROM earlier.state, 'state', NULL),
               if(later.street IS DISTINCT FROM earlier.street, 'street', NULL),
               if(later.website_url IS DISTINCT FROM earlier.website_url, 'website_url', NULL)) AS differences
    FROM later FULL JOIN earlier USING (feed_id, ingest_date, previous_date, id)
)
SELECT * EXCLUDE (differences), if(change = 'changed', differences, NULL) AS changed_fields
FROM compared
WHERE change <> 'changed' OR differences <> ''
