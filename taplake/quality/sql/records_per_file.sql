-- Each file's status and records, and the records of its run.
-- uses: parsed_files
SELECT file_id, run_id, file_name, status, len(record_list) AS records,
       (sum(len(record_list)) OVER (PARTITION BY run_id))::BIGINT AS run_records
FROM parsed_files
