-- The elements of each feed's and day's newest successful run, numbered from 0.
-- uses: served_elements
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page, record_index) - 1 AS place
FROM served_elements JOIN successful_runs USING (run_id)
WHERE run_id IN (SELECT max(run_id) FROM successful_runs GROUP BY feed_id, ingest_date)
