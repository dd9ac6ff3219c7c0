SELECT account_id, update_id, changed_at,
       change_kind = 'delete' AS is_deleted,
       CASE WHEN change_kind <> 'delete' THEN email END AS email,
       CASE WHEN change_kind <> 'delete' THEN segment END AS segment,
       CASE WHEN change_kind <> 'delete' THEN credit_cents END AS credit_cents
FROM account_updates
WHERE change_kind IN ('insert', 'update', 'delete')
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1
