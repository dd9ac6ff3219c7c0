WITH RECURSIVE cleaned AS (
    SELECT account_id,
           nullif(lower(nfc_normalize(
               trim(regexp_replace(COLUMNS(* EXCLUDE account_id), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')
           )), '')
    FROM (SELECT account_id, email, full_name, address.country, address.postcode FROM accounts)
), people (account_id, email, full_name, country, postcode) AS (
    FROM cleaned
), links AS (
    SELECT a.account_id AS source, b.account_id AS target FROM people AS a JOIN people AS b USING (email)
    UNION
    SELECT a.account_id, b.account_id FROM people AS a JOIN people AS b USING (full_name, country, postcode)
), reached (account_id, origin) AS (
    SELECT account_id, account_id FROM people
    WHERE account_id NOT IN (SELECT source FROM links WHERE target < source)
    UNION
    SELECT target, origin FROM reached JOIN links ON source = account_id WHERE origin < target
)
SELECT account_id, person_id, count(*) OVER (PARTITION BY person_id) AS n_accounts
FROM (SELECT account_id, min(origin) AS person_id FROM reached GROUP BY account_id)
QUALIFY n_accounts > 1
