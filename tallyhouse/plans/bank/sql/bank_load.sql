-- The loaded and rejected rows of each bank table.
WITH transactions AS (SELECT DISTINCT * FROM bank_transactions),
accounts AS (SELECT DISTINCT * FROM bank_accounts),
good_cards AS (
    SELECT * FROM bank_cards
    WHERE length(rtrim(card_number, ' ')) <= 19 AND length(rtrim(cvv, ' ')) <= 3
),
good_accounts AS (
    SELECT * FROM accounts
    WHERE card_id IN (SELECT card_id FROM good_cards)
      AND length(rtrim(iban, ' ')) <= 34 AND length(rtrim(bank_code, ' ')) <= 11
      AND length(rtrim(national_id, ' ')) <= 15 AND length(rtrim(account_type, ' ')) <= 100
      AND length(rtrim(currency_code, ' ')) <= 3 AND length(rtrim(COLUMNS('_name$'), ' ')) <= 150
),
good_transactions AS (
    SELECT * FROM transactions
    WHERE account_id IN (SELECT account_id FROM good_accounts)
      AND amount IS NOT NULL AND created_on IS NOT NULL AND state IS NOT NULL
      AND length(rtrim(receiver_iban, ' ')) <= 34 AND length(rtrim(currency_code, ' ')) <= 3
)
SELECT 'cards' AS table_name, count(*) AS loaded_rows,
       (SELECT count(*) FROM bank_cards) - count(*) AS rejected_rows
FROM good_cards
UNION ALL SELECT 'accounts', count(*), (SELECT count(*) FROM accounts) - count(*) FROM good_accounts
UNION ALL
SELECT 'transactions', count(*), (SELECT count(*) FROM transactions) - count(*) FROM good_transactions
UNION ALL SELECT 'banks', count(DISTINCT lower(rtrim(bank_code, ' '))), 0 FROM good_accounts
UNION ALL SELECT 'account_types', count(DISTINCT lower(rtrim(account_type, ' '))), 0 FROM good_accounts
UNION ALL SELECT 'users', count(DISTINCT lower(rtrim(national_id, ' '))), 0 FROM good_accounts
UNION ALL SELECT 'clients', count(DISTINCT client_id), 0 FROM good_accounts
UNION ALL
SELECT 'currencies', count(DISTINCT lower(rtrim(currency_code, ' '))), 0
FROM (SELECT currency_code FROM good_accounts UNION SELECT currency_code FROM good_transactions)
