WITH lines AS (
    SELECT DISTINCT * FROM checkout_lines
), totals AS (
    SELECT checkout_id, coalesce(sum(quantity::HUGEINT * unit_cents), 0) AS line_cents FROM lines GROUP BY checkout_id
), placed AS (
    SELECT * FROM checkouts LEFT JOIN totals USING (checkout_id)
)
SELECT 'repeated_line' AS check_name, count(*) AS n_checked, count(*) - (SELECT count(*) FROM lines) AS n_failed
FROM checkout_lines
UNION ALL
SELECT 'line_missing_value', count(*), count(*) FILTER (product_id IS NULL OR quantity IS NULL OR unit_cents IS NULL)
FROM lines
UNION ALL
SELECT 'line_unknown_checkout', count(*), count(*) FILTER (checkout_id NOT IN (SELECT checkout_id FROM checkouts))
FROM lines
UNION ALL
SELECT 'line_unknown_product', count(*), count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
FROM lines
UNION ALL
SELECT 'checkout_unknown_account', count(*),
       count(account_id) FILTER (account_id NOT IN (SELECT account_id FROM accounts))
FROM placed
UNION ALL
SELECT 'checkout_without_lines', count(*), count(*) FILTER (line_cents IS NULL)
FROM placed
UNION ALL
SELECT 'checkout_total_mismatch', count(*), count(*) FILTER (line_cents <> total_cents)
FROM placed
