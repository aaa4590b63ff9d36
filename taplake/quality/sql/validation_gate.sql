-- Which way each landed run goes, and what goes with it.
-- uses: ingestion_validation
SELECT run_id, verdict, if(verdict = 0, 'bronze_to_silver', 'remediation') AS branch,
       if(verdict = 0, records, 0) AS passed_records, if(verdict = 0, 0, files) AS quarantined_files,
       violations + unreadable_files AS quarantined_violations
FROM ingestion_validation
