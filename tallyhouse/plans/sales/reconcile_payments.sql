WITH paid AS (
    SELECT checkout_id,
           sum(amount_cents) FILTER (payment_kind = 'capture') AS captured,
           sum(amount_cents) FILTER (payment_kind = 'refund') AS refunded
    FROM (SELECT DISTINCT * FROM payments)
    WHERE payment_kind IN ('capture', 'refund') AND checkout_id IS NOT NULL
    GROUP BY checkout_id
)
SELECT checkout_id,
       total_cents AS due_cents,
       coalesce(captured, 0)::BIGINT AS captured_cents,
       coalesce(refunded, 0)::BIGINT AS refunded_cents,
       CASE WHEN placed_at IS NULL THEN 'unknown_checkout'
            WHEN due_cents IS NULL THEN 'no_total'
            WHEN captured_cents = due_cents THEN 'settled'
            WHEN captured_cents > due_cents THEN 'overpaid'
            WHEN captured_cents = 0 THEN 'unpaid'
            ELSE 'underpaid' END AS outcome
FROM checkouts
FULL JOIN paid USING (checkout_id)
