WITH totals AS (
    SELECT checkout_id, payment_kind, sum(amount_cents) AS total
    FROM (SELECT DISTINCT * FROM payments)
    GROUP BY checkout_id, payment_kind
), valued AS (
    SELECT checkout_id, line_no, product_id, currency,
           CASE WHEN quantity > 0 AND unit_cents > 0 THEN quantity::HUGEINT * unit_cents ELSE 0 END AS worth
    FROM checkouts LEFT JOIN (SELECT DISTINCT * FROM checkout_lines) USING (checkout_id)
), weighted AS (
    SELECT *, CASE WHEN max(worth) OVER (PARTITION BY checkout_id) = 0 THEN 1 ELSE worth END AS weight FROM valued
), exact AS (
    SELECT checkout_id, line_no, product_id, currency, payment_kind, coalesce(total, 0) * weight AS numerator,
           sum(weight) OVER (PARTITION BY checkout_id, payment_kind) AS weights
    FROM weighted
    CROSS JOIN (VALUES ('capture'), ('refund')) AS kinds (payment_kind)
    LEFT JOIN totals USING (checkout_id, payment_kind)
), rounded AS (
    SELECT *, (numerator % weights + weights) % weights AS lost FROM exact
), shared AS (
    SELECT *,
           (numerator - lost) // weights + (
               row_number() OVER (PARTITION BY checkout_id, payment_kind ORDER BY lost DESC, line_no)
               <= sum(lost) OVER (PARTITION BY checkout_id, payment_kind) // weights
           )::INTEGER AS cents
    FROM rounded
)
SELECT checkout_id, line_no, product_id, currency,
       (sum(cents) FILTER (payment_kind = 'capture'))::BIGINT AS captured_cents,
       (sum(cents) FILTER (payment_kind = 'refund'))::BIGINT AS refunded_cents
FROM shared
GROUP BY checkout_id, line_no, product_id, currency
