-- The accounts held under the default name.
SELECT DISTINCT account_id, client_id, first_name, last_name, iban, balance, currency_code,
       account_type, bank_name, branch_name, state
FROM bank_accounts
WHERE lower(rtrim(first_name, ' ')) = 'velmira' AND lower(rtrim(last_name, ' ')) = 'dostravek'
