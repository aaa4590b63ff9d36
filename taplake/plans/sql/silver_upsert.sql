-- The current table after merging the validated landed records, with each row's action.
-- uses: silver_current, validated_listings
WITH accepted AS (
    SELECT source.* FROM validated_listings source LEFT JOIN silver_current target USING (id)
    WHERE target.id IS NULL OR source.ingest_date >= target.ingest_date
), unchanged AS (
    SELECT * EXCLUDE (ingest_date) FROM accepted
    INTERSECT
    SELECT * EXCLUDE (ingest_date, record_id) FROM silver_current
)
SELECT *, CASE WHEN id NOT IN (SELECT id FROM silver_current) THEN 'inserted'
               WHEN id IN (SELECT id FROM unchanged) THEN 'confirmed'
               ELSE 'updated' END AS action
FROM accepted
UNION ALL
SELECT * EXCLUDE (record_id), 'kept' FROM silver_current ANTI JOIN accepted USING (id)
