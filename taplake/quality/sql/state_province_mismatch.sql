-- The raw values in which state and state_province differ.
SELECT id, state, state_province,
       CASE WHEN state IS NULL OR state_province IS NULL THEN 'one_null'
            WHEN lower(trim(regexp_replace(state, '[^a-zA-Z0-9 ]', '', 'g')))
               = lower(trim(regexp_replace(state_province, '[^a-zA-Z0-9 ]', '', 'g'))) THEN 'spelling'
            ELSE 'different' END AS kind,
       count(*) AS row_count
FROM bronze_records
WHERE state IS DISTINCT FROM state_province
GROUP BY id, state, state_province
