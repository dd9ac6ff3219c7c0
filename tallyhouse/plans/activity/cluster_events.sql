WITH events AS (
    SELECT DISTINCT event_id, account_id, event_type, event_time, event_value FROM activity_log
)
SELECT 'by_time' AS lookup_name, * FROM events
WHERE event_time >= TIMESTAMP '2024-04-06 18:00:00' AND event_time < TIMESTAMP '2024-04-08 06:00:00'
UNION ALL
SELECT 'by_value', * FROM events
WHERE event_value >= 100 AND event_value < 500
UNION ALL
SELECT 'by_both', * FROM events
WHERE event_time >= TIMESTAMP '2024-03-18' AND event_time < TIMESTAMP '2024-04-01'
  AND event_value >= 10 AND event_value < 50
