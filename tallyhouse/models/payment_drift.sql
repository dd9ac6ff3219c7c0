WITH captures AS (
    SELECT DISTINCT * FROM payments WHERE payment_kind = 'capture'
), numbers AS (
    SELECT paid_at, unnest(['amount_cents', 'prior_tries', 'payer_age_days']) AS input_name,
           unnest([amount_cents, prior_tries, payer_age_days]) AS value
    FROM captures
), binned AS (
    SELECT paid_at, input_name, (CASE WHEN value <= 0 THEN 0 ELSE length(bin(value)) END)::VARCHAR AS bin FROM numbers
    UNION ALL
    SELECT paid_at, unnest(['pay_method', 'billing_country', 'network_country']),
           unnest([pay_method, billing_country, network_country])
    FROM captures
), counts AS (
    SELECT input_name,
           count(*) FILTER (paid_at < TIMESTAMP '2024-04-15') AS n_before,
           count(*) FILTER (paid_at >= TIMESTAMP '2024-04-15') AS n_after
    FROM binned
    GROUP BY input_name, bin
), shares AS (
    SELECT *, (n_before + 0.5) / sum(n_before + 0.5) OVER bins AS p, (n_after + 0.5) / sum(n_after + 0.5) OVER bins AS q
    FROM counts
    WINDOW bins AS (PARTITION BY input_name)
)
SELECT input_name, count(*) AS n_bins,
       CASE WHEN sum(n_before) > 0 AND sum(n_after) > 0 THEN sum((p - q) * ln(p / q)) END AS stability_index
FROM shares
GROUP BY input_name
