WITH delays AS (
    SELECT received_at::DATE AS received_date, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS seconds
    FROM (SELECT DISTINCT event_id, event_time, received_at FROM activity_log WHERE event_time IS NOT NULL)
)
SELECT received_date,
       quantile_cont(seconds, 0.5) AS median_seconds,
       quantile_cont(seconds, 0.95) AS p95_seconds,
       quantile_cont(seconds, 0.99) AS p99_seconds,
       count(*) AS n_events,
       count(*) FILTER (seconds < 0) AS n_ahead
FROM delays
GROUP BY received_date
