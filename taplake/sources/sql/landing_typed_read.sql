-- The landed files read with the declared schema; a broken file gives one row of nulls.
-- uses: parsed_files
WITH records AS (
    SELECT file_id,
           unnest(CASE WHEN status IN ('ok', 'empty') THEN record_list
                       WHEN json_type(document) = 'OBJECT' THEN [document]
                       WHEN regexp_matches(content, '\S') THEN [NULL] END) AS record
    FROM parsed_files
)
SELECT file_id,
       record->>'id' AS id, record->>'name' AS name, record->>'brewery_type' AS brewery_type,
       record->>'address_1' AS address_1, record->>'address_2' AS address_2,
       record->>'address_3' AS address_3, record->>'city' AS city,
       record->>'state_province' AS state_province, record->>'postal_code' AS postal_code,
       record->>'country' AS country, record->>'longitude' AS longitude,
       record->>'latitude' AS latitude, record->>'phone' AS phone,
       record->>'website_url' AS website_url, record->>'state' AS state,
       record->>'street' AS street
FROM records
