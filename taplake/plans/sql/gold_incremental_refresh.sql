-- How the newest day moves listings between the gold groups.
-- uses: silver_current
WITH earlier AS (
    SELECT id, brewery_type, country, state, city FROM conformed_bronze
    WHERE id IS NOT NULL AND ingest_date < (SELECT max(ingest_date) FROM bronze_records)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, record_id DESC) = 1
), later AS (
    SELECT id, brewery_type, country, state, city FROM silver_current
), marks AS (
    SELECT *, 'before' AS mark FROM earlier
    UNION ALL SELECT *, 'after' FROM later
    UNION ALL SELECT *, 'joined' FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'departed' FROM (FROM earlier EXCEPT FROM later)
)
SELECT brewery_type, country, state, city,
       count_if(mark = 'before')::INT AS count_before, count_if(mark = 'joined')::INT AS joined,
       count_if(mark = 'departed')::INT AS departed, count_if(mark = 'after')::INT AS breweries_count
FROM marks
GROUP BY ALL
