WITH events AS (
    SELECT DISTINCT event_id, account_id, event_type, event_time, product_id
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL
), clicks AS (
    SELECT * FROM events
    WHERE event_type = 'click'
    QUALIFY row_number() OVER (PARTITION BY account_id, event_time ORDER BY event_id DESC) = 1
)
SELECT p.event_id AS purchase_id, p.account_id, p.event_time AS purchase_time,
       c.event_id AS click_id, c.event_time AS click_time, c.product_id AS click_product_id
FROM (SELECT * FROM events WHERE event_type = 'purchase') AS p
ASOF LEFT JOIN clicks AS c ON p.account_id = c.account_id AND p.event_time >= c.event_time
