-- The pages that each run's total calls for.
-- uses: page_plan
SELECT run_id, unnest(generate_series(1, pages))::INT AS page
FROM page_plan
