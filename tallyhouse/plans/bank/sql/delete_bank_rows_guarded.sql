-- Closed accounts and their clients, persons and currencies, with the rows that block each.
WITH accounts AS (
    SELECT DISTINCT account_id, client_id, state, lower(rtrim(national_id, ' ')) AS person,
           lower(rtrim(currency_code, ' ')) AS code
    FROM bank_accounts
),
transactions AS (SELECT DISTINCT * FROM bank_transactions),
clients AS (SELECT client_id, arg_min(person, account_id) AS person FROM accounts GROUP BY ALL),
closed AS (
    SELECT *, (SELECT count(*) FROM transactions t WHERE t.account_id = a.account_id) AS blockers
    FROM accounts a WHERE state = 0
),
accounts_left AS (
    SELECT * FROM accounts WHERE account_id NOT IN (SELECT account_id FROM closed WHERE blockers = 0)
),
asked_clients AS (
    SELECT *, (SELECT count(*) FROM accounts_left a WHERE a.client_id = c.client_id) AS blockers
    FROM clients c WHERE client_id IN (SELECT client_id FROM closed)
),
clients_left AS (
    SELECT * FROM clients
    WHERE client_id NOT IN (SELECT client_id FROM asked_clients WHERE blockers = 0)
),
uses AS (
    SELECT code FROM accounts_left
    UNION ALL SELECT lower(rtrim(currency_code, ' ')) FROM transactions
    UNION ALL SELECT lower(rtrim(currency_code, ' ')) FROM exchange_rates
)
SELECT *, blockers = 0 AS deleted FROM (
    SELECT 'accounts' AS table_name, account_id::VARCHAR AS row_key, blockers FROM closed
    UNION SELECT 'clients', client_id::VARCHAR, blockers FROM asked_clients
    UNION SELECT 'users', person, (SELECT count(*) FROM clients_left l WHERE l.person = c.person)
          FROM asked_clients c
    UNION SELECT 'currencies', code, (SELECT count(*) FROM uses u WHERE u.code = c.code)
          FROM closed c
)
