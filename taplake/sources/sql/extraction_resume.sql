-- The progress of each run after three starts of a resumable extraction.
-- uses: needed_pages, checked_responses
WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY response_id) AS attempt
    FROM checked_responses
), stored AS (
    SELECT run_id, page, min(attempt) AS requests, arg_min(json_array_length(document), attempt) AS records
    FROM tries
    WHERE reason IS NULL AND attempt <= 3
    GROUP BY ALL
)
SELECT run_id, pages AS pages_needed, count(stored.requests) AS pages_stored,
       (coalesce(sum(stored.requests), 0) + 3 * (pages - pages_stored))::BIGINT AS requests,
       coalesce(sum(stored.records), 0)::BIGINT AS records, pages_stored = pages AS complete
FROM page_plan LEFT JOIN needed_pages USING (run_id) LEFT JOIN stored USING (run_id, page)
WHERE total IS NOT NULL
GROUP BY run_id, pages
