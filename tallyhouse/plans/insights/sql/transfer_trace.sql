-- The accounts that transfers from frozen accounts reach, level by level.
WITH RECURSIVE accounts AS (SELECT DISTINCT * FROM bank_accounts),
receivers AS (
    SELECT *, lower(rtrim(iban, ' ')) AS iban_key FROM accounts
    QUALIFY row_number() OVER (PARTITION BY iban_key ORDER BY account_id) = 1
),
edges AS (
    SELECT DISTINCT t.account_id AS src, r.account_id AS dst
    FROM bank_transactions t
    JOIN accounts a ON a.account_id = t.account_id
    JOIN receivers r ON r.iban_key = lower(rtrim(t.receiver_iban, ' '))
    WHERE t.state = 1
),
reached (account_id, hops, source_id) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id FROM accounts WHERE state = 2
    UNION ALL
    SELECT dst, min(hops) + 1, min(source_id)
    FROM reached JOIN edges ON src = account_id
    WHERE dst NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY dst
)
SELECT * FROM reached
