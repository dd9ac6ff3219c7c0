SELECT o_orderkey,
       (row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey))::INTEGER AS price_rank,
       o_custkey, o_orderdate, o_totalprice
FROM orders
WHERE isfinite(o_totalprice)
QUALIFY price_rank <= 100
