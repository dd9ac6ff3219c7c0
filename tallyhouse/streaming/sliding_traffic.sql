WITH placed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, event_type
    FROM activity_log
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_rows, count(*) FILTER (event_type = 'error') AS n_errors
FROM placed
GROUP BY window_start
