-- Every landed record as JSON text with its place and counts of its keys.
-- uses: landed_records
SELECT file_id, record_index, file_name, len(json_keys(record))::INT AS key_count,
       len([kind FOR kind IN json_type(record, '$.*') IF kind = 'NULL'])::INT AS null_keys,
       if(json_type(record, 'id') = 'VARCHAR', record->>'id', NULL) AS id,
       record::VARCHAR AS record_json
FROM landed_records
