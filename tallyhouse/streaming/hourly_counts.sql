SELECT date_trunc('hour', event_time) AS window_start, event_type,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_rows
FROM activity_log
WHERE event_time IS NOT NULL
GROUP BY ALL
