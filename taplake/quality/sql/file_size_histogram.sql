-- How many files hold how many records.
-- uses: records_per_file
SELECT records AS records_in_file, count(*) AS files,
       (sum(count(*)) OVER ())::BIGINT AS total_files, (sum(sum(records)) OVER ())::BIGINT AS total_records
FROM records_per_file
GROUP BY records
