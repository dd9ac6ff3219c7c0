WITH sold AS (
    SELECT checkout_id, account_id, placed_at, category_id, quantity
    FROM (SELECT DISTINCT * FROM checkout_lines)
    JOIN checkouts USING (checkout_id)
    JOIN products USING (product_id)
    WHERE quantity > 0
)
SELECT promotion_id,
       count(quantity) AS n_lines,
       coalesce(sum(quantity), 0)::BIGINT AS n_units,
       count(DISTINCT checkout_id) AS n_checkouts,
       count(DISTINCT account_id) AS n_accounts
FROM promotions
LEFT JOIN sold ON sold.category_id = promotions.category_id
    AND placed_at >= starts_at AND placed_at < coalesce(ends_at, TIMESTAMP 'infinity')
GROUP BY promotion_id
