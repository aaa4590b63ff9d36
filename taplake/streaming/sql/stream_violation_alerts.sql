-- Violations per hour of landing, issue and field.
-- uses: violation_report
SELECT date_trunc('hour', landed_at) AS hour_start, issue, field_name, count(*) AS violations,
       count(DISTINCT file_id) AS files, min(file_id) AS first_file_id
FROM violation_report JOIN landing_files USING (file_id)
GROUP BY ALL
