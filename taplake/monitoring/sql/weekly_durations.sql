-- All durations of each task and week in ascending order, against which percentiles are checked.
-- uses: valid_timings
SELECT task_name, date_trunc('week', start_time)::DATE AS week_start,
       list(elapsed_time_seconds ORDER BY elapsed_time_seconds) AS durations
FROM valid_timings
GROUP BY ALL
