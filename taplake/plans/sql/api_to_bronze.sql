-- The files that an extraction lands.
-- uses: landed_elements
WITH files AS (
    SELECT feed_id, ingest_date, run_id, place // 1000 + 1 AS part,
           list(if(json_type(element, 'id') = 'VARCHAR', element->>'id', NULL) ORDER BY place) AS ids
    FROM landed_elements
    GROUP BY ALL
)
SELECT feed_id, 'PART_' || part || '_AT_' || strftime(ingest_date, '%Y_%m_%d') || '.json' AS file_name,
       run_id, len(ids) AS records, ids[1] AS first_id, ids[-1] AS last_id
FROM files
