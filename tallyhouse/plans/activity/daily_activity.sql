SELECT event_time::DATE AS event_date, event_type,
       count(DISTINCT event_id) AS n_events,
       count(DISTINCT account_id) AS n_accounts,
       count(DISTINCT event_id) FILTER (received_at >= TIMESTAMP '2024-04-01') AS n_added
FROM activity_log
WHERE event_time IS NOT NULL
GROUP BY event_date, event_type
