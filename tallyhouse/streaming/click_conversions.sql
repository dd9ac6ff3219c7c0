WITH events AS (
    SELECT DISTINCT event_id, account_id, product_id, event_type, event_time FROM activity_log
)
SELECT c.event_id AS click_id, p.event_id AS purchase_id, account_id, product_id,
       epoch_us(p.event_time) - epoch_us(c.event_time) AS lag_micros
FROM (SELECT * FROM events WHERE event_type = 'click') AS c
JOIN (SELECT * FROM events WHERE event_type = 'purchase') AS p USING (account_id, product_id)
WHERE p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 1 HOUR
