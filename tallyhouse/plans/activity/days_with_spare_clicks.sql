WITH events AS (
    SELECT DISTINCT event_id, account_id, event_type, event_time::DATE AS event_date
    FROM activity_log
    WHERE event_time IS NOT NULL
), clicks AS (
    SELECT account_id, event_date FROM events WHERE event_type = 'click'
), purchases AS (
    SELECT account_id, event_date FROM events WHERE event_type = 'purchase'
), spare AS (
    SELECT account_id, event_date, count(*) AS n_copies
    FROM (SELECT * FROM clicks EXCEPT ALL SELECT * FROM purchases)
    GROUP BY account_id, event_date
)
SELECT spare.*, unbought.event_date IS NOT NULL AS no_purchase
FROM spare
LEFT JOIN (SELECT * FROM clicks EXCEPT SELECT * FROM purchases) AS unbought
    ON spare.account_id IS NOT DISTINCT FROM unbought.account_id AND spare.event_date = unbought.event_date
