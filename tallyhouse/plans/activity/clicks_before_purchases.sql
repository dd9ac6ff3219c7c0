WITH events AS (
    SELECT DISTINCT event_id, account_id, event_type, event_time
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT p.event_id AS purchase_id, p.account_id, p.event_time AS purchase_time,
       count(c.event_id) AS n_clicks,
       min(c.event_time) AS first_click_time,
       max(c.event_time) AS last_click_time
FROM (SELECT * FROM events WHERE event_type = 'purchase') AS p
LEFT JOIN (SELECT * FROM events WHERE event_type = 'click') AS c
    ON c.account_id = p.account_id AND c.event_time BETWEEN p.event_time - INTERVAL 1 HOUR AND p.event_time
GROUP BY ALL
