-- The days on which a feed's volume differs from the day before by over 30 percent.
WITH volumes AS (
    SELECT feed_id, ingest_date, count(DISTINCT record_id) AS volume FROM bronze_records GROUP BY ALL
), calendar AS (
    SELECT feed_id,
           unnest((SELECT generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY) FROM volumes))::DATE
               AS ingest_date
    FROM (SELECT DISTINCT feed_id FROM volumes)
), compared AS (
    SELECT feed_id, ingest_date, coalesce(volume, 0) AS records,
           lag(records) OVER (PARTITION BY feed_id ORDER BY ingest_date) AS previous_records
    FROM calendar LEFT JOIN volumes USING (feed_id, ingest_date)
)
SELECT *, CASE WHEN records = 0 THEN 'missing' WHEN previous_records = 0 THEN 'appeared'
               WHEN records < previous_records THEN 'drop' ELSE 'surge' END AS alert
FROM compared
WHERE abs(records - previous_records) > 0.3 * previous_records
