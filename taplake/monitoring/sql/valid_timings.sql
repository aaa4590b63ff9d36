-- The entries with a valid start and end.
-- uses: parsed_timings
SELECT * FROM parsed_timings WHERE start_time IS NOT NULL AND end_time IS NOT NULL
