-- The needed pages without a good answer.
-- uses: needed_pages, page_answers
SELECT run_id, page, if(response_id IS NULL, 'no_response', page_answers.reason) AS reason,
       status_code, coalesce(attempts, 0) AS attempts
FROM needed_pages LEFT JOIN page_answers USING (run_id, page)
WHERE response_id IS NULL OR page_answers.reason IS NOT NULL
