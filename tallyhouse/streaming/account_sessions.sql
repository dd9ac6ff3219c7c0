WITH gaps AS (
    SELECT account_id, event_time, event_type,
           lag(event_time) OVER (PARTITION BY account_id ORDER BY event_time) AS time_before
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (event_time > time_before + INTERVAL 30 MINUTE)
               OVER (PARTITION BY account_id ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT account_id, min(event_time) AS session_start, max(event_time) AS last_event_time,
       count(*) AS n_rows, count(*) FILTER (event_type = 'purchase') AS n_purchases
FROM numbered
GROUP BY account_id, session_no
