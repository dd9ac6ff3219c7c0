WITH contents AS (
    SELECT DISTINCT checkout_id, product_id FROM checkout_lines WHERE product_id IS NOT NULL AND quantity > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM contents
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT checkout_id) FROM contents) / (a.n * b.n) AS lift
FROM counted AS a
JOIN counted AS b ON a.checkout_id = b.checkout_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 3
