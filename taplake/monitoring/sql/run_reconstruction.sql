-- The runs that the timing entries add up to.
-- uses: valid_timings
WITH marked AS (
    SELECT *, task_name = 'api_ingestion_to_bronze'
              OR coalesce(start_time > lag(end_time) OVER feed + INTERVAL 20 MINUTE, true) AS begins
    FROM valid_timings
    WINDOW feed AS (PARTITION BY feed_id ORDER BY start_time, entry_id)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY feed_id ORDER BY start_time, entry_id) AS run FROM marked
)
SELECT max(entry_id) FILTER (begins) AS first_entry_id, feed_id, min(start_time) AS started_at,
       max(end_time) AS ended_at, count(*) AS tasks, sum(elapsed_time_seconds) AS busy_seconds,
       first(task_name ORDER BY elapsed_time_seconds DESC, start_time, entry_id) AS slowest_task,
       list_has_all(list(task_name), ['api_ingestion_to_bronze', 'bronze_to_silver', 'silver_to_gold']) AS complete
FROM numbered
GROUP BY feed_id, run
