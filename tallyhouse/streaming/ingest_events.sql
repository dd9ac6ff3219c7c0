SELECT received_at::DATE AS received_date,
       count(*) FILTER (event_time IS NOT NULL AND event_type IS NOT NULL) AS n_stored,
       count(*) FILTER (event_time IS NULL OR event_type IS NULL) AS n_quarantined,
       count(DISTINCT event_id) FILTER (event_time IS NOT NULL AND event_type IS NOT NULL) AS n_events
FROM activity_log
GROUP BY received_date
