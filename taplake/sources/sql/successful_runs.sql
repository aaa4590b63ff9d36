-- The runs that have a total and no bad page.
-- uses: page_plan, response_guard
SELECT run_id, feed_id, ingest_date, total
FROM api_meta JOIN page_plan USING (run_id)
WHERE total IS NOT NULL AND run_id NOT IN (SELECT run_id FROM response_guard)
