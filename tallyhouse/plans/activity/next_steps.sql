WITH events AS (
    SELECT DISTINCT event_id, account_id, event_time, event_type
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL
), steps AS (
    SELECT event_type,
           CASE WHEN lead(event_time) OVER timeline <= event_time + INTERVAL 30 MINUTE
                THEN lead(event_type) OVER timeline END AS next_type
    FROM events
    WINDOW timeline AS (PARTITION BY account_id ORDER BY event_time, event_id)
)
SELECT event_type, next_type, count(*) AS n_steps, count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS share
FROM steps
GROUP BY event_type, next_type
