WITH events AS (
    SELECT DISTINCT event_id, event_value FROM activity_log
), decades AS (
    SELECT d::INTEGER AS decade, ('1e' || d)::DOUBLE AS lower_bound FROM range(-324, 309) AS exponents (d)
), kinds AS (
    SELECT CASE WHEN event_value IS NULL THEN 'missing'
                WHEN NOT isfinite(event_value) THEN 'not_finite'
                WHEN event_value = 0 THEN 'zero'
                WHEN event_value > 0 THEN 'positive'
                ELSE 'negative' END AS value_kind,
           CASE WHEN isfinite(event_value) AND event_value <> 0 THEN abs(event_value) END AS magnitude
    FROM events
)
SELECT value_kind, decade, count(*) AS n_events, exp(avg(ln(magnitude))) AS geometric_mean
FROM kinds
ASOF LEFT JOIN decades ON magnitude >= lower_bound
GROUP BY value_kind, decade
