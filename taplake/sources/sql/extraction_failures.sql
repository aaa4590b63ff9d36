-- The runs that have no total or lack a page.
-- uses: page_plan, response_guard
WITH lacking AS (SELECT run_id, count(*) AS bad_pages FROM response_guard GROUP BY run_id)
SELECT run_id, feed_id, ingest_date, coalesce(problem, 'bad_pages') AS problem, pages,
       coalesce(pages - bad_pages, 0) AS pages_stored
FROM api_meta JOIN page_plan USING (run_id) LEFT JOIN lacking USING (run_id)
WHERE page_plan.problem IS NOT NULL OR bad_pages > 0
