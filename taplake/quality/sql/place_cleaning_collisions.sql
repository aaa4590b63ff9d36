-- The cleaned place values that are empty or come from several spellings.
-- uses: bronze_values
WITH counted AS (
    SELECT field_name, raw, count(*) AS uses FROM bronze_values
    WHERE field_name IN ('city', 'state', 'country') AND raw IS NOT NULL
    GROUP BY ALL
)
SELECT field_name, lower(trim(regexp_replace(raw, '[^a-zA-Z0-9 ]', '', 'g'))) AS cleaned,
       count(*) AS spellings, sum(uses)::BIGINT AS row_count,
       first(raw ORDER BY uses DESC, raw) AS top_spelling, max(uses) AS top_spelling_rows
FROM counted
GROUP BY field_name, cleaned
HAVING spellings > 1 OR cleaned = ''
