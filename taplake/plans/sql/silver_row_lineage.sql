-- The silver rows with their copies, feeds and days.
-- uses: conformed_bronze
SELECT id, name, brewery_type, address_1, address_2, address_3, city, postal_code, country,
       longitude, latitude, phone, website_url, state, street,
       count(*) AS copies, count(DISTINCT feed_id) AS feeds, min(ingest_date) AS first_seen,
       max(ingest_date) AS last_seen, min(record_id) AS first_record_id
FROM conformed_bronze
GROUP BY ALL
