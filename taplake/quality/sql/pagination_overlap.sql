-- The ids that one run was served more than once.
-- uses: page_answers
WITH elements AS (
    SELECT run_id, page, unnest(json_extract(document, '$[*]')) AS element FROM page_answers WHERE reason IS NULL
)
SELECT run_id, element->>'id' AS id, count(*) AS copies, min(page) AS first_page, max(page) AS last_page
FROM elements
WHERE json_type(element, 'id') = 'VARCHAR'
GROUP BY ALL
HAVING count(*) > 1
