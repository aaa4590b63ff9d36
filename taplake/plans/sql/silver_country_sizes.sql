-- Rows and distinct ids per country of silver, which a compaction must keep.
-- uses: distinct_silver
SELECT country, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM distinct_silver
GROUP BY country
