WITH RECURSIVE uses AS (
    SELECT DISTINCT account_id, device_id FROM activity_log WHERE account_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.account_id AS source, b.account_id AS target
    FROM uses AS a
    JOIN uses AS b USING (device_id)
), reached (account_id, origin) AS (
    SELECT account_id, account_id FROM uses
    WHERE account_id NOT IN (SELECT source FROM links WHERE target < source)
    UNION
    SELECT target, origin FROM reached JOIN links ON source = account_id WHERE origin < target
), members AS (
    SELECT account_id, min(origin) AS cluster_id FROM reached GROUP BY account_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT account_id) AS n_accounts, count(DISTINCT device_id) AS n_devices
    FROM members
    JOIN uses USING (account_id)
    GROUP BY cluster_id
)
SELECT account_id, cluster_id, n_accounts, n_devices
FROM members
JOIN clusters USING (cluster_id)
