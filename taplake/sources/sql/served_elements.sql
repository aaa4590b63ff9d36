-- The array elements in the needed pages of the successful runs.
-- uses: successful_runs, needed_pages, page_answers
SELECT run_id, page, unnest(range(json_array_length(document)::BIGINT))::INT AS record_index,
       unnest(json_extract(document, '$[*]')) AS element
FROM successful_runs JOIN needed_pages USING (run_id) JOIN page_answers USING (run_id, page)
