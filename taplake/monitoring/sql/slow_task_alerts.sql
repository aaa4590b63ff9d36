-- The executions that took over twice the median of the previous fourteen.
-- uses: valid_timings
SELECT entry_id, feed_id, task_name, start_time, elapsed_time_seconds,
       median(elapsed_time_seconds) OVER recent AS baseline_seconds,
       elapsed_time_seconds / baseline_seconds AS slowdown
FROM valid_timings
WINDOW recent AS (
    PARTITION BY feed_id, task_name ORDER BY start_time, entry_id ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5 AND baseline_seconds > 0 AND elapsed_time_seconds > 2 * baseline_seconds
