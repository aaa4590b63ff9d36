-- The ids with several silver rows, and the fields that differ.
-- uses: distinct_silver
SELECT id, count(*) AS versions,
       concat_ws(',',
           if(count(DISTINCT [address_1]) > 1, 'address_1', NULL),
           if(count(DISTINCT [address_2]) > 1, 'address_2', NULL),
           if(count(DISTINCT [address_3]) > 1, 'address_3', NULL),
           if(count(DISTINCT [brewery_type]) > 1, 'brewery_type', NULL),
           if(count(DISTINCT [city]) > 1, 'city', NULL),
           if(count(DISTINCT [country]) > 1, 'country', NULL),
           if(count(DISTINCT [latitude]) > 1, 'latitude', NULL),
           if(count(DISTINCT [longitude]) > 1, 'longitude', NULL),
           if(count(DISTINCT [name]) > 1, 'name', NULL),
           if(count(DISTINCT [phone]) > 1, 'phone', NULL),
           if(count(DISTINCT [postal_code]) > 1, 'postal_code', NULL),
           if(count(DISTINCT [state]) > 1, 'state', NULL),
           if(count(DISTINCT [street]) > 1, 'street', NULL),
           if(count(DISTINCT [website_url]) > 1, 'website_url', NULL)) AS differing_fields
FROM distinct_silver
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
