-- What comes of trying each feed's and day's runs in turn until one passes, for rules that all ask for strings.
-- uses: served_elements
WITH elements AS (
    SELECT run_id, json_type(element) IS DISTINCT FROM 'OBJECT' OR EXISTS (
        SELECT 1 FROM field_rules
        WHERE coalesce(json_type(element, field_name), 'absent')
              NOT IN ('VARCHAR', if(allows_null, 'NULL', 'VARCHAR'))) AS is_broken
    FROM served_elements
), judged AS (
    SELECT run_id, count(is_broken) AS records, records = total AND count(*) FILTER (is_broken) = 0 AS is_valid
    FROM successful_runs LEFT JOIN elements USING (run_id)
    GROUP BY run_id, total
), made AS (
    SELECT feed_id, ingest_date, run_id, records,
           CASE WHEN is_valid IS NULL THEN 'extraction' WHEN NOT is_valid THEN 'validation' END AS failed_at,
           min(if(is_valid, run_id, NULL)) OVER (PARTITION BY feed_id, ingest_date) AS first_pass
    FROM api_meta LEFT JOIN judged USING (run_id)
    QUALIFY run_id <= coalesce(first_pass, run_id)
)
SELECT feed_id, ingest_date, count(*) AS tries, max(run_id) AS run_id,
       CASE WHEN first_pass IS NULL THEN 'escalated' WHEN tries > 1 THEN 'recovered' ELSE 'passed' END AS outcome,
       arg_max(failed_at, run_id) FILTER (failed_at IS NOT NULL) AS last_failure,
       max(if(failed_at IS NULL, records, 0)) AS passed_records, (first_pass IS NULL)::BIGINT AS messages
FROM made
GROUP BY feed_id, ingest_date, first_pass
