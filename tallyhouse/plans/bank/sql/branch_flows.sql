-- Booked transfers between branches per month and currency.
WITH transactions AS (SELECT DISTINCT * FROM bank_transactions),
accounts AS (SELECT DISTINCT * FROM bank_accounts),
receivers AS (
    SELECT *, lower(rtrim(iban, ' ')) AS iban_key FROM accounts
    QUALIFY row_number() OVER (PARTITION BY iban_key ORDER BY account_id) = 1
)
SELECT a.bank_code AS from_bank_code, r.bank_code AS to_bank_code,
       CAST(date_trunc('month', created_on) AS DATE) AS flow_month, t.currency_code,
       count(*) AS transfers, count(DISTINCT t.account_id) AS senders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 4)) AS total_amount
FROM transactions t
JOIN accounts a ON a.account_id = t.account_id
LEFT JOIN receivers r ON r.iban_key = lower(rtrim(t.receiver_iban, ' '))
WHERE t.state = 1 AND created_on IS NOT NULL
GROUP BY ALL
