WITH changes AS (
    SELECT account_id, changed_at AS since, change_kind = 'delete' AS is_deleted, account_updates.segment
    FROM account_updates LEFT JOIN accounts USING (account_id)
    WHERE change_kind IN ('insert', 'update', 'delete') AND (updated_at IS NULL OR changed_at > updated_at)
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY update_id DESC) = 1
), states AS (
    SELECT *, lead(since) OVER (PARTITION BY account_id ORDER BY since) AS until
    FROM (SELECT * FROM changes UNION ALL SELECT account_id, updated_at, false, segment FROM accounts)
), shared AS (
    -- A far day stands for an open end.
    SELECT promotion_id, segment, account_id, until IS NULL AND ends_at IS NULL AS is_endless,
           epoch_us(least(until, ends_at, TIMESTAMP '9999-12-31')) - epoch_us(greatest(since, starts_at)) AS micros,
           epoch_us(least(ends_at, TIMESTAMP '9999-12-31')) - epoch_us(starts_at) AS run_micros
    FROM states CROSS JOIN promotions
    WHERE NOT is_deleted
), by_account AS (
    SELECT promotion_id, segment, sum(micros) AS micros, max(run_micros) AS run_micros,
           bool_or(is_endless) AS is_endless
    FROM shared
    WHERE shared.micros > 0
    GROUP BY promotion_id, segment, account_id
)
SELECT promotion_id, segment, count(*) AS n_accounts, count(*) FILTER (micros = run_micros) AS n_throughout,
       CASE WHEN NOT bool_or(is_endless) THEN sum(micros)::DOUBLE / 86400000000 END AS account_days
FROM by_account
GROUP BY promotion_id, segment
