-- The pairs of listings in one city whose cleaned names are at most two edits apart.
-- uses: silver_current
WITH named AS (
    SELECT id, country, state, city, lower(trim(regexp_replace(name, '[^a-zA-Z0-9 ]', '', 'g'))) AS cleaned
    FROM silver_current
    WHERE cleaned <> '' AND state <> '' AND city <> ''
)
SELECT a.id AS left_id, b.id AS right_id, levenshtein(a.cleaned, b.cleaned)::INT AS edits
FROM named a JOIN named b USING (country, state, city)
WHERE a.id < b.id AND abs(length(a.cleaned) - length(b.cleaned)) <= 2 AND edits <= 2
