WITH placed AS (
    SELECT date_trunc('hour', event_time) AS window_start,
           epoch_us(received_at) - epoch_us(window_start + INTERVAL 70 MINUTE) AS past_closing
    FROM activity_log
    WHERE event_time IS NOT NULL
)
SELECT window_start,
       count(*) FILTER (past_closing <= 0) AS n_on_time,
       count(*) FILTER (past_closing > 0) AS n_late,
       max(past_closing) FILTER (past_closing > 0) AS max_late_micros
FROM placed
GROUP BY window_start
