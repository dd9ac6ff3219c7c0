WITH captures AS (
    SELECT DISTINCT payment_id, checkout_id, paid_at, amount_cents FROM payments WHERE payment_kind = 'capture'
), due AS (
    SELECT checkout_id, placed_at + INTERVAL 8 MINUTE AS deadline, total_cents AS due_cents FROM checkouts
)
SELECT checkout_id, deadline, due_cents,
       coalesce(sum(amount_cents) FILTER (paid_at <= deadline), 0)::BIGINT AS captured_cents,
       count(*) FILTER (paid_at > deadline) AS n_late,
       coalesce(sum(amount_cents) FILTER (paid_at > deadline), 0)::BIGINT AS late_cents
FROM due LEFT JOIN captures USING (checkout_id)
GROUP BY checkout_id, deadline, due_cents
HAVING due_cents > greatest(captured_cents, 0)
