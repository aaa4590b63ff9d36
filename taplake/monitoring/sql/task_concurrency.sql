-- The tasks running in each hour, found by looking at every second.
-- uses: valid_timings
WITH seconds AS (
    SELECT entry_id, unnest(range(start_time, end_time, INTERVAL 1 SECOND)) AS instant FROM valid_timings
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY instant) AS running FROM seconds
)
SELECT date_trunc('hour', instant) AS hour_start, count(DISTINCT entry_id) AS tasks, max(running) AS peak,
       first(instant ORDER BY running DESC, instant) AS peak_at, count(*) AS busy_seconds
FROM counted
GROUP BY ALL
