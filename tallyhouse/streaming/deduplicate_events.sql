SELECT DISTINCT event_id, account_id, event_type, event_time, received_at
FROM activity_log
