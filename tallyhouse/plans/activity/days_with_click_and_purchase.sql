WITH events AS (
    SELECT DISTINCT event_id, account_id, event_type, event_time::DATE AS event_date
    FROM activity_log
    WHERE event_time IS NOT NULL
)
SELECT account_id, event_date, count(*) AS n_copies
FROM (
    SELECT account_id, event_date FROM events WHERE event_type = 'click'
    INTERSECT ALL
    SELECT account_id, event_date FROM events WHERE event_type = 'purchase'
)
GROUP BY account_id, event_date
