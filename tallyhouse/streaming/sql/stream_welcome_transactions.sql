-- One welcome transaction per account.
WITH accounts AS (SELECT DISTINCT * FROM bank_accounts)
SELECT account_id, 'BG18REVLL122223233' AS receiver_iban, 5::DECIMAL(19, 4) AS amount,
       currency_code, opened_at AS created_on, 1::SMALLINT AS state
FROM accounts
