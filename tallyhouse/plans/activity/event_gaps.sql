SELECT event_id, account_id, event_time,
       lag(event_id) OVER timeline AS previous_event_id,
       epoch_us(event_time) - epoch_us(lag(event_time) OVER timeline) AS micros_since_previous,
       epoch_us(lead(event_time) OVER timeline) - epoch_us(event_time) AS micros_until_next
FROM (SELECT DISTINCT event_id, account_id, event_time FROM activity_log)
WHERE account_id IS NOT NULL AND event_time IS NOT NULL
WINDOW timeline AS (PARTITION BY account_id ORDER BY event_time, event_id)
