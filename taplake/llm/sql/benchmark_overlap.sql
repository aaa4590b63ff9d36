-- Per document, the words inside any window of a benchmark item, by looking up every stretch of words.
-- uses: corpus_words
WITH items AS (
    SELECT
        CAST(item_id AS VARCHAR) AS item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM benchmark
),
windows AS (
    SELECT
        item_id,
        least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items
    WHERE len(words) > 0
),
stretches AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM corpus_words, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM stretches JOIN windows USING (passage)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM corpus_words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
