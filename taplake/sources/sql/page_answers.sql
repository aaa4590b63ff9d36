-- The last response of each page, and how many the page has had.
-- uses: checked_responses
SELECT *, count(*) OVER (PARTITION BY run_id, page) AS attempts
FROM checked_responses
QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, page)
