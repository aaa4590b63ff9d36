-- Each feed's stretches of schedule days without a gold task.
-- uses: valid_timings
WITH scheduled AS (
    SELECT feed_id, task_name, (start_time - INTERVAL '18 hours 10 minutes')::DATE AS day FROM valid_timings
), missed AS (
    SELECT feed_id, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM scheduled))::DATE AS day
    FROM (SELECT DISTINCT feed_id FROM scheduled)
    EXCEPT
    SELECT feed_id, day FROM scheduled WHERE task_name = 'silver_to_gold'
), stretches AS (
    SELECT *, day - (row_number() OVER (PARTITION BY feed_id ORDER BY day))::INT AS stretch FROM missed
)
SELECT feed_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       max(day) = (SELECT max(day) FROM scheduled) AS ongoing
FROM stretches
GROUP BY feed_id, stretch
