-- Per document, the places of the phrases that mark a licence family, by testing every word.
-- uses: corpus_words
WITH triples AS (
    SELECT
        doc_id,
        unnest(range(len(words))) AS place,
        unnest([array_to_string(words[i + 1:i + 3], ' ') || ' ' FOR i IN range(len(words))]) AS triple
    FROM corpus_words
),
places AS (
    SELECT
        doc_id,
        place,
        CASE
            WHEN starts_with(triple, 'cc by ') THEN 'cc-by'
            WHEN triple = 'general public license ' THEN 'gpl'
            WHEN triple = 'all rights reserved ' THEN 'reserved'
        END AS family
    FROM triples
    WHERE family IS NOT NULL
)
SELECT
    doc_id,
    n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM corpus_words) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
