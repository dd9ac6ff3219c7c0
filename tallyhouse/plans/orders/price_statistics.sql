SELECT l_returnflag,
       count(*) AS n_lines,
       avg(l_extendedprice) AS mean_price,
       stddev_samp(l_extendedprice) AS stddev_price,
       quantile_cont(l_extendedprice, 0.5) AS median_price,
       quantile_cont(l_extendedprice, 0.95) AS p95_price,
       CASE WHEN min(l_quantity) < max(l_quantity) AND min(l_extendedprice) < max(l_extendedprice)
            THEN corr(l_quantity, l_extendedprice) END AS quantity_price_corr
FROM lineitem
WHERE abs(l_quantity) < 1e10 AND abs(l_extendedprice) < 1e10
GROUP BY l_returnflag
