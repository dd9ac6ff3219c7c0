SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice, c_mktsegment
FROM orders
JOIN customer ON o_custkey = c_custkey
