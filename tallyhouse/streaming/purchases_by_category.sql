SELECT event_time::DATE AS event_date, products.category_id, category_name,
       count(*) AS n_purchases, coalesce(sum(price_cents), 0)::BIGINT AS list_cents
FROM (SELECT DISTINCT event_id, event_time, product_id FROM activity_log WHERE event_type = 'purchase') AS purchases
LEFT JOIN products USING (product_id)
LEFT JOIN categories ON categories.category_id = products.category_id
WHERE event_time IS NOT NULL
GROUP BY ALL
