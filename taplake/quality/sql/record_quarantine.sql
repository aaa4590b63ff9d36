-- Whether each landed record is accepted or quarantined, and for which fields.
-- uses: landing_raw_records, violation_report
SELECT file_id, record_index, id, if(count(field_name) > 0, 'quarantine', 'accepted') AS destination,
       string_agg(field_name, ',' ORDER BY field_name) AS broken_fields
FROM landing_raw_records LEFT JOIN violation_report USING (file_id, record_index)
GROUP BY file_id, record_index, id
