-- Executions and durations per task and day.
-- uses: valid_timings
WITH daily AS (
    SELECT task_name, start_time::DATE AS start_date, count(*) AS executions, count(DISTINCT feed_id) AS feeds,
           sum(elapsed_time_seconds) AS total_seconds, median(elapsed_time_seconds) AS median_seconds,
           max(elapsed_time_seconds) AS max_seconds
    FROM valid_timings
    GROUP BY ALL
)
SELECT *, total_seconds / nullif(sum(total_seconds) OVER (PARTITION BY start_date), 0) AS share_of_day
FROM daily
