WITH active AS (
    SELECT DISTINCT account_id, event_time::DATE AS day
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_date FROM active
)
SELECT event_date,
       count(DISTINCT account_id) FILTER (day = event_date) AS active_1d,
       count(DISTINCT account_id) FILTER (day >= event_date - 6) AS active_7d,
       count(DISTINCT account_id) AS active_28d
FROM calendar
LEFT JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
