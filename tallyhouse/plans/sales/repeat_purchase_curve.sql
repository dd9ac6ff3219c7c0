WITH buyers AS (
    SELECT coalesce(created_at >= (SELECT min(placed_at) FROM checkouts), false) AS is_new, channel AS first_channel,
           placed_at::DATE AS first_day, (lead(placed_at) OVER history)::DATE AS second_day
    FROM checkouts
    LEFT JOIN accounts USING (account_id)
    WHERE account_id IS NOT NULL
    WINDOW history AS (PARTITION BY account_id ORDER BY placed_at, checkout_id)
    QUALIFY row_number() OVER history = 1
), waits AS (
    SELECT *, (coalesce(second_day, (SELECT max(placed_at)::DATE FROM checkouts)) - first_day)::INTEGER AS days
    FROM buyers
), steps AS (
    SELECT is_new, first_channel, days,
           (sum(count(*)) OVER (PARTITION BY is_new, first_channel ORDER BY days DESC))::BIGINT AS n_waiting,
           count(second_day) AS n_returned
    FROM waits
    GROUP BY is_new, first_channel, days
)
SELECT *,
       1 - product(1 - n_returned / n_waiting) OVER (PARTITION BY is_new, first_channel ORDER BY days) AS returned_share
FROM steps
