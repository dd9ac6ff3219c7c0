WITH last_changes AS (
    SELECT account_id, change_kind, changed_at
    FROM account_updates
    WHERE change_kind IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1
), erased AS (
    SELECT c.account_id, changed_at AS deleted_at, a.account_id IS NOT NULL AS had_account
    FROM last_changes AS c
    LEFT JOIN accounts AS a USING (account_id)
    WHERE change_kind = 'delete' AND (a.account_id IS NULL OR updated_at < changed_at)
)
SELECT e.*,
       (SELECT count(DISTINCT update_id) FROM account_updates WHERE account_id = e.account_id) AS n_updates,
       (SELECT count(DISTINCT event_id) FROM activity_log WHERE account_id = e.account_id) AS n_events,
       (SELECT count(DISTINCT checkout_id) FROM checkouts WHERE account_id = e.account_id) AS n_checkouts,
       (SELECT count(*) FROM accounts ANTI JOIN erased USING (account_id)
        WHERE referrer_id = e.account_id) AS n_referrals
FROM erased AS e
