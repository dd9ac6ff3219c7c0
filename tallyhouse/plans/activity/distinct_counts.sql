SELECT event_type,
       count(*) AS n_rows,
       count(DISTINCT event_id) AS n_events,
       count(DISTINCT account_id) AS n_accounts,
       count(DISTINCT device_id) AS n_devices,
       count(DISTINCT product_id) AS n_products
FROM activity_log
GROUP BY event_type
