-- The figures and verdict of each landed run.
-- uses: records_per_file, violation_report
WITH breaches AS (
    SELECT file_id, count(field_name) AS found FROM violation_report GROUP BY file_id
), tallies AS (
    SELECT run_id, count(file_id) AS files,
           count(*) FILTER (status NOT IN ('ok', 'empty')) AS unreadable_files,
           coalesce(sum(records), 0)::BIGINT AS records, expected_total,
           coalesce(sum(found), 0)::BIGINT AS violations
    FROM landing_runs LEFT JOIN records_per_file USING (run_id) LEFT JOIN breaches USING (file_id)
    GROUP BY run_id, expected_total
)
SELECT *, if(records = expected_total, 0, 1) AS count_flag,
       if(violations > 0 OR unreadable_files > 0, 1, 0) AS type_flag, count_flag + type_flag AS verdict
FROM tallies
