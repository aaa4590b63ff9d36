-- The shape, types and non-null counts of the three layers.
-- uses: brewery_counts
WITH bronze AS (
    SELECT count(*) AS layer_rows, count(COLUMNS(* EXCLUDE (record_id, feed_id, ingest_date, loaded_at)))
    FROM bronze_records
), silver AS (
    SELECT count(*) AS layer_rows, count(COLUMNS(*)), count(*) AS last_updated_silver FROM distinct_silver
), gold AS (
    SELECT count(*) AS layer_rows, count(COLUMNS(*)), count(*) AS last_updated_gold FROM brewery_counts
), counts AS (
    UNPIVOT (
        SELECT 'bronze' AS layer, * FROM bronze
        UNION ALL BY NAME SELECT 'silver' AS layer, * FROM silver
        UNION ALL BY NAME SELECT 'gold' AS layer, * FROM gold)
    ON COLUMNS(* EXCLUDE (layer, layer_rows)) INTO NAME column_name VALUE non_null
)
SELECT layer, column_name,
       CASE WHEN column_name LIKE 'last_updated%' THEN 'timestamp'
            WHEN column_name = 'breweries_count' THEN 'int'
            WHEN layer = 'silver' AND column_name IN ('latitude', 'longitude') THEN 'double'
            ELSE 'string' END AS data_type,
       non_null, layer_rows, (count(*) OVER (PARTITION BY layer))::INT AS layer_columns
FROM counts
