WITH placed AS (
    SELECT account_id, event_value,
           row_number() OVER (PARTITION BY account_id ORDER BY event_value) AS place,
           count(*) OVER (PARTITION BY account_id) AS n_values
    FROM (SELECT DISTINCT event_id, account_id, event_value FROM activity_log)
    WHERE account_id IS NOT NULL AND isfinite(event_value) AND event_value >= 0
)
SELECT account_id, n_values, n_values // 10 AS n_trimmed, avg(event_value) AS trimmed_mean
FROM placed
WHERE place > n_values // 10 AND place <= n_values - n_values // 10
GROUP BY account_id, n_values
