-- The archive with one row per record and source field.
SELECT record_id, ingest_date, field_name, raw
FROM bronze_records
UNPIVOT INCLUDE NULLS (raw FOR field_name IN (
       id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
       country, longitude, latitude, phone, website_url, state, street))
