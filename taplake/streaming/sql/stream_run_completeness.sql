-- Whether and when each run with a total had all its pages.
-- uses: needed_pages, checked_responses
WITH receipts AS (
    SELECT run_id, page, min(fetched_at) AS received_at
    FROM needed_pages JOIN checked_responses USING (run_id, page)
    WHERE reason IS NULL
    GROUP BY ALL
)
SELECT run_id, pages AS pages_needed, count(page) AS pages_received,
       CASE WHEN pages = 0 THEN requested_at WHEN pages_received = pages THEN max(received_at) END AS completed_at,
       CASE WHEN completed_at IS NULL THEN 'incomplete'
            WHEN completed_at <= requested_at + INTERVAL 2 HOUR THEN 'on_time'
            ELSE 'late' END AS status
FROM page_plan JOIN api_meta USING (run_id) LEFT JOIN receipts USING (run_id)
WHERE total IS NOT NULL
GROUP BY run_id, pages, requested_at
