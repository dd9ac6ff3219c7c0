SELECT DISTINCT event_id, event_time::DATE AS event_date, account_id, event_type, event_time, received_at, page_url
FROM activity_log
WHERE event_time >= TIMESTAMP '2024-03-15' AND event_time < TIMESTAMP '2024-03-16'
