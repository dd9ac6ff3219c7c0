SELECT c_custkey, c_nationkey, c_acctbal,
       rank() OVER by_balance AS balance_rank,
       dense_rank() OVER by_balance AS balance_dense_rank,
       (ntile(4) OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC, c_custkey))::INTEGER AS quartile
FROM customer
WHERE NOT isnan(c_acctbal)
WINDOW by_balance AS (PARTITION BY c_nationkey ORDER BY c_acctbal DESC)
