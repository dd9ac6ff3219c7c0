WITH deciding AS (
    SELECT u.*
    FROM account_updates AS u
    LEFT JOIN accounts AS a USING (account_id)
    WHERE change_kind IN ('insert', 'update', 'delete') AND (a.account_id IS NULL OR changed_at > updated_at)
    QUALIFY row_number() OVER (PARTITION BY u.account_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT account_id, full_name, email, segment, credit_cents, updated_at
FROM accounts
ANTI JOIN deciding USING (account_id)
UNION ALL
SELECT account_id, full_name, d.email, d.segment, d.credit_cents, changed_at
FROM deciding AS d
LEFT JOIN accounts USING (account_id)
WHERE change_kind <> 'delete'
