-- Every row of the archive, conformed.
WITH parsed AS (
    SELECT * EXCLUDE (state_province) REPLACE (
        try_cast(trim(replace(latitude, ',', '.')) AS FLOAT)::DOUBLE AS latitude,
        try_cast(trim(replace(longitude, ',', '.')) AS FLOAT)::DOUBLE AS longitude)
    FROM bronze_records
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
