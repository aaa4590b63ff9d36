-- The records of the readable files, each with its index.
-- uses: parsed_files
SELECT file_id, run_id, ingest_date, file_name,
       unnest(range(len(record_list)))::INT AS record_index, unnest(record_list) AS record
FROM parsed_files
