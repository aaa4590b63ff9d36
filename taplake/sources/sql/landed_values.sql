-- Every top-level key of every landed record, with its JSON type.
-- uses: landed_records
WITH entries AS (
    SELECT * EXCLUDE (record), unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM landed_records
)
SELECT * EXCLUDE (kind),
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_type
FROM entries
