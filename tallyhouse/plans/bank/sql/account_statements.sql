-- The transactions of active accounts.
SELECT DISTINCT transaction_id, account_id, iban AS sender_iban, receiver_iban, amount, created_on
FROM bank_transactions JOIN bank_accounts a USING (account_id)
WHERE a.state = 1
