WITH RECURSIVE rooted AS (
    SELECT account_id, account_id AS root_id, 0 AS depth
    FROM accounts
    WHERE referrer_id IS NULL OR referrer_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT a.account_id, root_id, depth + 1
    FROM accounts AS a
    JOIN rooted ON a.referrer_id = rooted.account_id
)
SELECT account_id, root_id, depth,
       CASE WHEN root_id IS NOT NULL THEN count(*) OVER (PARTITION BY root_id) END AS tree_size,
       root_id IS NULL AS is_looped
FROM accounts
LEFT JOIN rooted USING (account_id)
