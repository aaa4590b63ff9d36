-- The silver rows of a daily job on empty storage, for rules that all ask for strings.
-- uses: landed_elements
WITH failing AS (
    SELECT run_id FROM landed_elements GROUP BY run_id, total HAVING count(*) <> total
    UNION
    SELECT run_id FROM landed_elements
    WHERE EXISTS (
        SELECT 1 FROM field_rules
        WHERE coalesce(json_type(element, field_name), 'absent')
              NOT IN ('VARCHAR', if(allows_null, 'NULL', 'VARCHAR')))
), passed AS (
    SELECT element->>'id' AS id, element->>'name' AS name, element->>'brewery_type' AS brewery_type,
           element->>'address_1' AS address_1, element->>'address_2' AS address_2,
           element->>'address_3' AS address_3, element->>'city' AS city,
           element->>'state_province' AS state_province, element->>'postal_code' AS postal_code,
           element->>'country' AS country, element->>'longitude' AS longitude,
           element->>'latitude' AS latitude, element->>'phone' AS phone,
           element->>'website_url' AS website_url, element->>'state' AS state,
           element->>'street' AS street
    FROM landed_elements ANTI JOIN failing USING (run_id)
), parsed AS (
    SELECT * EXCLUDE (state_province) REPLACE (
        try_cast(trim(replace(latitude, ',', '.')) AS FLOAT)::DOUBLE AS latitude,
        try_cast(trim(replace(longitude, ',', '.')) AS FLOAT)::DOUBLE AS longitude)
    FROM passed
)
SELECT DISTINCT * REPLACE (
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
