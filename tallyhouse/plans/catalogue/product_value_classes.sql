WITH sold AS (
    SELECT product_id, sum(quantity)::HUGEINT * price_cents AS cents
    FROM (SELECT DISTINCT * FROM checkout_lines)
    JOIN products USING (product_id)
    GROUP BY product_id, price_cents
), ranked AS (
    SELECT *, row_number() OVER by_value AS value_rank, sum(cents) OVER by_value AS so_far, sum(cents) OVER () AS in_all
    FROM sold
    WHERE cents > 0
    WINDOW by_value AS (ORDER BY cents DESC, product_id)
)
SELECT product_id, value_rank, cents / 100 AS list_value, so_far / in_all AS cumulative_share,
       CASE WHEN (so_far - cents) * 100 < in_all * 80 THEN 'A'
            WHEN (so_far - cents) * 100 < in_all * 95 THEN 'B'
            ELSE 'C' END AS value_class
FROM ranked
