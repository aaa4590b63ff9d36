-- The source fields of every element of the successful runs.
-- uses: served_elements
SELECT run_id, page, record_index,
       element->>'id' AS id, element->>'name' AS name, element->>'brewery_type' AS brewery_type,
       element->>'address_1' AS address_1, element->>'address_2' AS address_2,
       element->>'address_3' AS address_3, element->>'city' AS city,
       element->>'state_province' AS state_province, element->>'postal_code' AS postal_code,
       element->>'country' AS country, element->>'longitude' AS longitude,
       element->>'latitude' AS latitude, element->>'phone' AS phone,
       element->>'website_url' AS website_url, element->>'state' AS state,
       element->>'street' AS street
FROM served_elements
