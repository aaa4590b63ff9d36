-- The keys and JSON types of each day, and how they stand to the rules.
-- uses: landed_values
WITH seen AS (
    SELECT ingest_date, field_name, value_type, count(*) AS records FROM landed_values GROUP BY ALL
), days AS (
    SELECT ingest_date, count(*) AS day_records FROM landed_records GROUP BY ALL
)
SELECT ingest_date, field_name, value_type AS json_type, records, records / day_records AS share,
       CASE WHEN allows_null IS NULL THEN 'unknown_key'
            WHEN value_type = field_rules.json_type OR value_type = 'null' AND allows_null THEN 'expected'
            ELSE 'unexpected_type' END AS status,
       min(ingest_date) OVER (PARTITION BY field_name, value_type) AS first_seen
FROM seen JOIN days USING (ingest_date) LEFT JOIN field_rules USING (field_name)
