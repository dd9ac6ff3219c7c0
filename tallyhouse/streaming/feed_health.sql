WITH counted AS (
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows,
           count(*) FILTER (event_time IS NULL OR event_type IS NULL) AS n_unusable,
           count(*) FILTER (event_type = 'error') AS n_errors
    FROM activity_log
    GROUP BY hour_start
), hours AS (
    SELECT hour_start, coalesce(n_rows, 0) AS n_rows, coalesce(n_unusable, 0) AS n_unusable,
           coalesce(n_errors, 0) AS n_errors
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counted)
    LEFT JOIN counted USING (hour_start)
), learnt AS (
    SELECT *, nullif(sum(n_rows) OVER past, 0) AS n_before,
           (sum(n_errors) OVER past + 0.5::DOUBLE) / (n_before + 1) AS usual_share
    FROM hours
    WINDOW past AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT * EXCLUDE n_before,
       coalesce(
           n_errors > n_rows * usual_share + 3 * sqrt(n_rows * usual_share * (1 - usual_share) * (1 + n_rows / n_before)),
           false
       ) AS is_alert,
       0::BIGINT AS n_late_rows
FROM learnt
WHERE hour_start + INTERVAL 2 HOUR <= (SELECT max(received_at) FROM activity_log)
