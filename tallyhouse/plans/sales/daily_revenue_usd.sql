WITH rates AS (
    SELECT * FROM fx_rates
    WHERE usd_per_unit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency, valid_from ORDER BY rate_id DESC) = 1
)
SELECT placed_at::DATE AS order_date, c.currency,
       count(*) AS n_checkouts,
       count(*) FILTER (usd_per_unit IS NULL OR total_cents IS NULL) AS n_unconverted,
       sum(total_cents::DECIMAL(20, 0) * 0.01 * usd_per_unit)::DOUBLE AS revenue_usd
FROM checkouts AS c
ASOF LEFT JOIN rates AS r ON c.currency = r.currency AND placed_at >= valid_from
GROUP BY order_date, c.currency
