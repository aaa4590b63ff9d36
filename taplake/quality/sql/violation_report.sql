-- Every missing key, wrong type and malformed file.
-- uses: landed_values
WITH checks AS (
    SELECT file_id, record_index, unnest((SELECT list(field_rules) FROM field_rules), recursive := true)
    FROM landed_records
)
SELECT file_id, record_index, field_name, if(value_type IS NULL, 'missing_key', 'wrong_type') AS issue,
       json_type || if(allows_null, ' or null', '') AS expected, value_type AS actual
FROM checks LEFT JOIN landed_values USING (file_id, record_index, field_name)
WHERE value_type IS NULL OR if(value_type = 'null', NOT allows_null, value_type <> json_type)
UNION ALL
SELECT file_id, NULL, NULL, 'malformed_file', NULL, NULL FROM parsed_files WHERE status NOT IN ('ok', 'empty')
