-- Errors and response times in 30-minute windows that start every ten minutes.
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, fetched_at) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM (SELECT DISTINCT response_id, fetched_at, status_code, elapsed_ms FROM api_pages)
)
SELECT window_start, count(*) AS responses, count(*) FILTER (status_code IS DISTINCT FROM 200) AS errors,
       count(*) FILTER (status_code = 429) AS throttled, errors / responses AS error_rate,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM windowed
GROUP BY window_start
