-- How each column of the archive combined with the landed records is filled.
-- uses: bronze_values, landed_values
WITH archived AS (
    SELECT field_name, count(raw) AS filled FROM bronze_values GROUP BY ALL
), landed AS (
    SELECT field_name, count(*) FILTER (value_type <> 'null') AS filled
    FROM landed_values
    WHERE file_name LIKE '%.json'
    GROUP BY ALL
)
SELECT field_name AS column_name, archived.filled IS NULL AS is_new,
       coalesce(archived.filled, 0) AS archive_non_null, coalesce(landed.filled, 0) AS landed_non_null,
       (SELECT count(*) FROM bronze_records)
           + (SELECT count(*) FROM landed_records WHERE file_name LIKE '%.json') AS total_rows
FROM archived FULL JOIN landed USING (field_name)
