-- Each account's group, found by passing the lowest id along the transfers.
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
links AS (FROM edges UNION ALL SELECT dst, src FROM edges),
labels (account_id, group_id) USING KEY (account_id) AS (
    SELECT account_id, account_id FROM accounts
    UNION ALL
    SELECT dst, min(changed.group_id)
    FROM labels changed
    JOIN links ON src = changed.account_id
    JOIN recurring.labels known ON known.account_id = dst
    WHERE changed.group_id < known.group_id
    GROUP BY dst
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
