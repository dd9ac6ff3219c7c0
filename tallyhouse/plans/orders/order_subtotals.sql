SELECT grouping(o_orderstatus, o_orderpriority)::INTEGER AS grouping_level,
       o_orderstatus, o_orderpriority,
       count(*) AS n_orders,
       sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(12, 2)))::DOUBLE AS total_price
FROM orders
GROUP BY CUBE (o_orderstatus, o_orderpriority)
HAVING count(*) > 0
