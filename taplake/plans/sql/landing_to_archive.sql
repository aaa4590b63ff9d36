-- The records and the distinct ids that each feed landed on each day.
-- uses: landing_typed_read
SELECT feed_id, landing_files.ingest_date, count(*) AS records, count(DISTINCT id) AS listings
FROM landing_typed_read JOIN landing_files USING (file_id) JOIN landing_runs USING (run_id)
GROUP BY ALL
