WITH viewed AS (
    SELECT account_id, min(event_time) AS view_time
    FROM activity_log
    WHERE event_type = 'view' AND account_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY account_id
), clicked AS (
    SELECT *,
           (SELECT min(event_time) FROM activity_log AS e
            WHERE e.account_id = viewed.account_id AND event_type = 'click' AND event_time > view_time) AS click_time
    FROM viewed
), purchased AS (
    SELECT *,
           (SELECT min(event_time) FROM activity_log AS e
            WHERE e.account_id = clicked.account_id AND event_type = 'purchase' AND event_time > click_time
           ) AS purchase_time
    FROM clicked
)
SELECT *, CASE WHEN purchase_time IS NOT NULL THEN 'purchase'
               WHEN click_time IS NOT NULL THEN 'click'
               ELSE 'view' END AS stage
FROM purchased
