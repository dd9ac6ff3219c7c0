WITH lines AS (
    SELECT l_returnflag, l_linestatus,
           try_cast(l_quantity::VARCHAR AS DECIMAL(12, 2)) AS quantity,
           try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2))::DECIMAL(24, 2) AS price,
           try_cast(l_discount::VARCHAR AS DECIMAL(4, 2)) AS discount,
           try_cast(l_tax::VARCHAR AS DECIMAL(4, 2)) AS tax
    FROM lineitem
)
SELECT l_returnflag, l_linestatus,
       count(*) AS n_lines,
       sum(quantity)::DOUBLE AS sum_quantity,
       sum(price)::DOUBLE AS sum_price,
       sum(price * (1 - discount))::DOUBLE AS sum_net,
       sum(price * (1 - discount) * (1 + tax))::DOUBLE AS sum_charge,
       avg(discount)::DOUBLE AS avg_discount
FROM lines
GROUP BY l_returnflag, l_linestatus
