-- Each listing's last conformed record in the landed runs that pass validation.
-- uses: ingestion_validation, landed_records
WITH latest AS (
    SELECT record->>'id' AS id, record->>'name' AS name, record->>'brewery_type' AS brewery_type,
           record->>'address_1' AS address_1, record->>'address_2' AS address_2,
           record->>'address_3' AS address_3, record->>'city' AS city,
           record->>'state_province' AS state_province, record->>'postal_code' AS postal_code,
           record->>'country' AS country, record->>'longitude' AS longitude,
           record->>'latitude' AS latitude, record->>'phone' AS phone,
           record->>'website_url' AS website_url, record->>'state' AS state,
           record->>'street' AS street,
           ingest_date
    FROM landed_records JOIN ingestion_validation USING (run_id)
    WHERE verdict = 0 AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, file_id DESC, record_index DESC) = 1
), parsed AS (
    SELECT * EXCLUDE (state_province) REPLACE (
        try_cast(trim(replace(latitude, ',', '.')) AS FLOAT)::DOUBLE AS latitude,
        try_cast(trim(replace(longitude, ',', '.')) AS FLOAT)::DOUBLE AS longitude)
    FROM latest
)
SELECT * REPLACE (
    lower(trim(regexp_replace(address_1, '[^a-zA-Z0-9 ]', '', 'g'))) AS address_1,
    lower(trim(regexp_replace(address_2, '[^a-zA-Z0-9 ]', '', 'g'))) AS address_2,
    lower(trim(regexp_replace(address_3, '[^a-zA-Z0-9 ]', '', 'g'))) AS address_3,
    lower(trim(regexp_replace(street, '[^a-zA-Z0-9 ]', '', 'g'))) AS street,
    lower(trim(regexp_replace(city, '[^a-zA-Z0-9 ]', '', 'g'))) AS city,
    lower(trim(regexp_replace(state, '[^a-zA-Z0-9 ]', '', 'g'))) AS state,
    nullif(lower(trim(regexp_replace(country, '[^a-zA-Z0-9 ]', '', 'g'))), '') AS country,
    if(isnan(latitude) OR abs(latitude) > 90 OR latitude = 0, 0, latitude) AS latitude,
    if(isnan(longitude) OR abs(longitude) > 180 OR longitude = 0, 0, longitude) AS longitude)
FROM parsed
