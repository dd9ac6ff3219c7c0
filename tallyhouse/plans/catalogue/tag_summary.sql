WITH tagged AS (
    SELECT DISTINCT product_id, unnest(tags) AS tag FROM products
)
SELECT tag,
       count(DISTINCT tagged.product_id) AS n_products,
       count(DISTINCT lines.product_id) AS n_products_sold,
       coalesce(sum(quantity), 0)::BIGINT AS net_units
FROM tagged
LEFT JOIN (SELECT DISTINCT * FROM checkout_lines) AS lines ON lines.product_id = tagged.product_id
WHERE tag <> ''
GROUP BY tag
