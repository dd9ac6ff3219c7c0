WITH counts AS (
    SELECT account_id, event_time::DATE AS event_date, event_type, count(DISTINCT event_id) AS n
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, event_date, purchases.n AS n_purchases, errors.n AS n_errors
FROM (SELECT * FROM counts WHERE event_type = 'purchase') AS purchases
FULL JOIN (SELECT * FROM counts WHERE event_type = 'error') AS errors USING (account_id, event_date)
