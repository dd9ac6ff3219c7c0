WITH states AS (
    SELECT account_id, updated_at AS since, false AS is_deleted, segment FROM accounts
    UNION ALL
    SELECT u.account_id, changed_at, change_kind = 'delete', u.segment
    FROM account_updates AS u
    LEFT JOIN accounts AS a USING (account_id)
    WHERE change_kind IN ('insert', 'update', 'delete') AND (a.account_id IS NULL OR changed_at > updated_at)
    QUALIFY row_number() OVER (PARTITION BY u.account_id, changed_at ORDER BY update_id DESC) = 1
), runs AS (
    SELECT *,
           lead(since) OVER (PARTITION BY account_id ORDER BY since) AS until,
           row_number() OVER (PARTITION BY account_id ORDER BY since)
               - row_number() OVER (PARTITION BY account_id, is_deleted, segment ORDER BY since) AS run
    FROM states
)
SELECT account_id, min(since) AS valid_from, last(until ORDER BY since) AS valid_to, segment,
       bool_or(until IS NULL) AS is_current
FROM runs
WHERE NOT is_deleted
GROUP BY account_id, segment, run
