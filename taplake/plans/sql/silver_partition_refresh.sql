-- What the newest day adds to each country of silver.
-- uses: silver_row_lineage
WITH marked AS (
    SELECT country, first_seen = (SELECT max(ingest_date) FROM bronze_records) AS is_new
    FROM silver_row_lineage
)
SELECT country, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
       count(*) AS rows_after, bool_or(is_new) AS touched
FROM marked
GROUP BY country
