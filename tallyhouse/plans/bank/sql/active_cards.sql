-- Active cards on active accounts.
WITH accounts AS (SELECT DISTINCT * FROM bank_accounts)
SELECT account_id, first_name, last_name, card_number, validation_date, balance, currency_code,
       account_type
FROM accounts JOIN bank_cards USING (card_id, state)
WHERE state = 1
