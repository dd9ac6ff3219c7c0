WITH versions AS (
    SELECT account_id, updated_at AS since, NULL AS update_id, segment, true AS is_live FROM accounts
    UNION ALL
    SELECT account_id, changed_at, update_id, segment, change_kind <> 'delete'
    FROM account_updates
    WHERE change_kind IN ('insert', 'update', 'delete')
), states AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY account_id, since ORDER BY update_id DESC NULLS FIRST) = 1
), rates AS (
    SELECT * FROM fx_rates
    WHERE usd_per_unit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency, valid_from ORDER BY rate_id DESC) = 1
)
SELECT date_trunc('week', placed_at)::DATE AS order_week,
       CASE WHEN c.account_id IS NULL THEN 'guest' WHEN is_live THEN 'account' ELSE 'unknown' END AS buyer,
       CASE WHEN is_live THEN s.segment END AS segment,
       count(*) AS n_checkouts,
       count(*) FILTER (usd_per_unit IS NULL OR total_cents IS NULL) AS n_unconverted,
       sum(total_cents::DECIMAL(20, 0) * 0.01 * usd_per_unit)::DOUBLE AS revenue_usd
FROM checkouts AS c
ASOF LEFT JOIN rates AS r ON c.currency = r.currency AND placed_at >= valid_from
ASOF LEFT JOIN states AS s ON c.account_id = s.account_id AND placed_at >= since
GROUP BY 1, 2, 3
