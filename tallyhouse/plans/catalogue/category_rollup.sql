WITH RECURSIVE subtrees (category_id, member_id) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT subtrees.category_id, child.category_id
    FROM subtrees
    JOIN categories AS child ON child.parent_id = member_id
)
SELECT subtrees.category_id,
       count(DISTINCT member_id) AS n_categories,
       count(DISTINCT products.product_id) AS n_products,
       coalesce(sum(quantity), 0)::BIGINT AS net_units
FROM subtrees
LEFT JOIN products ON products.category_id = member_id
LEFT JOIN (SELECT DISTINCT * FROM checkout_lines) AS lines ON lines.product_id = products.product_id
GROUP BY subtrees.category_id
