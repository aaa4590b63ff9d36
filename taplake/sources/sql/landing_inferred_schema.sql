-- The keys of the readable .json files, with their types and counts.
-- uses: landed_values
SELECT field_name AS column_name,
       coalesce(string_agg(DISTINCT value_type, ',' ORDER BY value_type) FILTER (value_type <> 'null'), '')
           AS json_types,
       count(*) FILTER (value_type <> 'null') AS non_null,
       count(DISTINCT file_id) AS files,
       (SELECT count(*) FROM landed_records WHERE file_name LIKE '%.json') AS total_records
FROM landed_values
WHERE file_name LIKE '%.json'
GROUP BY field_name
