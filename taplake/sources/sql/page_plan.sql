-- Each run's total and pages, or the problem with its metadata.
WITH parsed AS (
    SELECT run_id, status_code, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM api_meta
), judged AS (
    SELECT run_id, document->>'total' AS declared,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
                WHEN declared IS NULL THEN 'missing_total'
                WHEN NOT regexp_full_match(declared, '[0-9]+') OR try_cast(declared AS BIGINT) IS NULL
                    THEN 'bad_total' END AS problem,
           CASE WHEN problem IS NULL THEN try_cast(declared AS BIGINT) END AS total
    FROM parsed
)
SELECT run_id, problem, total, ((total::HUGEINT + 99) // 100)::BIGINT AS pages,
       (total - 100 * greatest(pages - 1, 0))::INT AS last_page_records
FROM judged
