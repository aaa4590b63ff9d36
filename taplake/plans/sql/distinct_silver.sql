-- The distinct conformed rows of the archive.
-- uses: conformed_bronze
SELECT DISTINCT
       id, name, brewery_type, address_1, address_2, address_3, city, postal_code, country,
       longitude, latitude, phone, website_url, state, street
FROM conformed_bronze
