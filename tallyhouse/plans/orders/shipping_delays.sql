WITH delays AS (
    SELECT date_trunc('month', o_orderdate)::DATE AS order_month,
           l_shipdate::DATE - o_orderdate::DATE AS delay,
           isodow(l_shipdate) AS weekday
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    WHERE o_orderdate IS NOT NULL AND l_shipdate IS NOT NULL
)
SELECT order_month,
       count(*) AS n_lines,
       min(delay)::INTEGER AS min_days,
       max(delay)::INTEGER AS max_days,
       avg(delay) AS avg_days,
       count(*) FILTER (delay < 0) AS n_early,
       count(*) FILTER (weekday IN (6, 7)) AS n_weekend
FROM delays
GROUP BY order_month
