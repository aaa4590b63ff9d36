-- Every version of every listing with its period of validity.
-- uses: conformed_bronze
WITH daily AS (
    SELECT *, json_array(
           name, brewery_type, address_1, address_2, address_3, city, postal_code, country,
           longitude, latitude, phone, website_url, state, street)::VARCHAR AS attributes
    FROM conformed_bronze
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, ingest_date ORDER BY record_id DESC) = 1
), starts AS (
    SELECT * FROM daily
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY id ORDER BY ingest_date)
)
SELECT id, name, brewery_type, address_1, address_2, address_3, city, postal_code, country,
       longitude, latitude, phone, website_url, state, street,
       (row_number() OVER days)::INT AS version, ingest_date AS valid_from,
       lead(ingest_date) OVER days AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW days AS (PARTITION BY id ORDER BY ingest_date)
