WITH events AS (
    SELECT DISTINCT event_id, account_id, event_time,
           coalesce(try_cast(event_value::VARCHAR AS DECIMAL(12, 2)), 0) AS amount
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_id, account_id,
       (sum(amount) OVER so_far)::DOUBLE AS running_value,
       count(*) OVER last_hour AS hour_events,
       (sum(amount) OVER last_hour)::DOUBLE AS hour_value
FROM events
WINDOW so_far AS (PARTITION BY account_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING),
       last_hour AS (PARTITION BY account_id ORDER BY event_time RANGE INTERVAL 1 HOUR PRECEDING)
