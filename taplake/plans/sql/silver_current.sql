-- Each listing's most recent row, conformed.
-- uses: conformed_bronze
SELECT id, name, brewery_type, address_1, address_2, address_3, city, postal_code, country,
       longitude, latitude, phone, website_url, state, street, ingest_date, record_id
FROM conformed_bronze
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, record_id DESC) = 1
