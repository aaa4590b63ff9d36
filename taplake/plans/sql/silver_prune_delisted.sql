-- The listings that are in neither of the last two snapshots of any feed.
-- uses: silver_current
WITH served AS (
    SELECT id FROM bronze_records
    QUALIFY dense_rank() OVER (PARTITION BY feed_id ORDER BY ingest_date DESC) <= 2
), seen AS (
    SELECT id, count(DISTINCT ingest_date) AS days_seen FROM bronze_records GROUP BY id
)
SELECT id, name, brewery_type, country, ingest_date AS last_seen, days_seen
FROM silver_current JOIN seen USING (id) ANTI JOIN served USING (id)
