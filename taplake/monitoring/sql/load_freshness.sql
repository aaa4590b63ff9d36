-- How late each day's records arrived.
WITH delays AS (
    SELECT DISTINCT record_id, feed_id, ingest_date,
           floor((epoch_us(loaded_at) - epoch_us(ingest_date + TIME '18:10:00')) / 1e6)::BIGINT AS delay
    FROM bronze_records
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY ingest_date ORDER BY delay)
              >= 95 * count(*) OVER (PARTITION BY ingest_date) AS covers_most
    FROM delays
)
SELECT ingest_date, count(*) AS records, count(*) FILTER (delay > 86400) AS late_records,
       count(DISTINCT feed_id) FILTER (delay > 86400) AS late_feeds,
       min(delay) FILTER (covers_most) AS p95_delay_seconds, max(delay) AS max_delay_seconds
FROM ranked
GROUP BY ingest_date
