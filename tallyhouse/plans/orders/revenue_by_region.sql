SELECT r_name,
       count(*) AS n_lines,
       sum(try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2))::DECIMAL(24, 2)
           * (1 - try_cast(l_discount::VARCHAR AS DECIMAL(4, 2))))::DOUBLE AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE o_orderdate >= TIMESTAMP '1997-01-01' AND o_orderdate < TIMESTAMP '1998-01-01'
GROUP BY r_name
