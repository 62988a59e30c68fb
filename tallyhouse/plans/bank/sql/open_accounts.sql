-- The welcome transactions of the accounts opened since December 2025.
WITH accounts AS (SELECT DISTINCT * FROM bank_accounts)
SELECT (SELECT coalesce(max(transaction_id), 0) FROM bank_transactions)
           + row_number() OVER (ORDER BY account_id) AS transaction_id,
       account_id, 'BG18REVLL122223233' AS receiver_iban, 5::DECIMAL(19, 4) AS amount,
       currency_code, opened_at AS created_on, 1::SMALLINT AS state
FROM accounts
WHERE opened_at >= TIMESTAMP '2025-12-01' AND card_id IN (SELECT card_id FROM bank_cards)
