-- What parsing and clamping do to each country's raw coordinates.
WITH parsed AS (
    SELECT nullif(lower(trim(regexp_replace(country, '[^a-zA-Z0-9 ]', '', 'g'))), '') AS country, field_name,
           try_cast(trim(replace(raw, ',', '.')) AS FLOAT)::DOUBLE AS degrees,
           CASE WHEN raw IS NULL THEN 'missing'
                WHEN degrees IS NULL THEN 'unparsable'
                WHEN isnan(degrees) OR abs(degrees) > if(field_name = 'latitude', 90, 180) THEN 'clamped'
                WHEN raw LIKE '%,%' THEN 'comma'
                ELSE 'plain' END AS outcome,
           if(outcome = 'clamped', 0, degrees) AS kept
    FROM bronze_records UNPIVOT INCLUDE NULLS (raw FOR field_name IN (latitude, longitude))
)
SELECT country, field_name, outcome, count(*) AS row_count, min(kept) AS min_value, max(kept) AS max_value
FROM parsed
GROUP BY ALL
