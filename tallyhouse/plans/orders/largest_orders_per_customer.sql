SELECT o_custkey,
       (row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey))::INTEGER AS price_rank,
       o_orderkey, o_totalprice
FROM orders
WHERE o_custkey IS NOT NULL AND isfinite(o_totalprice)
QUALIFY price_rank <= 3
