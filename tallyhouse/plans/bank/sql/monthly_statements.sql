-- Totals and running totals per active account, currency and month.
WITH transactions AS (SELECT DISTINCT * FROM bank_transactions),
accounts AS (SELECT DISTINCT * FROM bank_accounts),
months AS (
    SELECT account_id, t.currency_code, CAST(date_trunc('month', created_on) AS DATE) AS statement_month,
           iban AS sender_iban, count(*) AS line_count,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 4)) AS total_amount,
           max(amount) AS largest_amount
    FROM transactions t JOIN accounts a USING (account_id)
    WHERE a.state = 1 AND created_on IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(total_amount) OVER (
    PARTITION BY account_id, currency_code ORDER BY statement_month
) AS running_amount
FROM months
