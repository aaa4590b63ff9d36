-- Each entry of the timing log once, with its times parsed.
SELECT DISTINCT * REPLACE (
    try_strptime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
    try_strptime(end_time, '%Y-%m-%d %H:%M:%S') AS end_time)
FROM task_timings
