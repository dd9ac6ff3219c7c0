WITH counts AS (
    SELECT account_id, event_type, count(DISTINCT event_id) AS n
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_type IS NOT NULL
    GROUP BY account_id, event_type
)
SELECT account_id,
       count(*)::INTEGER AS n_types,
       max(n) FILTER (event_type = 'purchase') AS n_purchases,
       first(event_type ORDER BY n DESC, event_type) AS top_type,
       string_agg(event_type || '=' || n, ',' ORDER BY event_type) AS type_counts
FROM counts
GROUP BY account_id
