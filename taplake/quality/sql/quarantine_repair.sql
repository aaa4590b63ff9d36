-- Each quarantined record with the fields that mending cannot put right, for rules that all ask for strings.
-- uses: record_quarantine, violation_report, landed_values
WITH stand_ins(field_name, other_key) AS (
    VALUES ('postal_code', 'zip'), ('state', 'state_province'), ('state_province', 'state')
), filled_in AS (
    SELECT breach.*,
           if(coalesce(actual, 'null') = 'null', coalesce(other.value_type, 'null'), actual) AS filled_type
    FROM violation_report AS breach
    LEFT JOIN stand_ins ON stand_ins.field_name = breach.field_name
    LEFT JOIN landed_values AS other
        ON other.file_id = breach.file_id AND other.record_index = breach.record_index
        AND other.field_name = other_key
), unmended AS (
    SELECT file_id, record_index, string_agg(field_name, ',' ORDER BY field_name) AS unmended_fields
    FROM filled_in
    WHERE filled_type NOT IN ('string', 'number') AND NOT (filled_type = 'null' AND expected LIKE '% or null')
    GROUP BY ALL
)
SELECT file_id, record_index, broken_fields, unmended_fields,
       if(unmended_fields IS NULL, 'accepted', 'quarantine') AS destination
FROM record_quarantine LEFT JOIN unmended USING (file_id, record_index)
WHERE broken_fields IS NOT NULL
