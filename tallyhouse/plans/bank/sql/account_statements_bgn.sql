-- The transactions of active accounts, with foreign amounts times the buy rate.
WITH transactions AS (SELECT DISTINCT * FROM bank_transactions),
accounts AS (SELECT DISTINCT * FROM bank_accounts),
rates AS (
    SELECT currency_code,
           CAST(try_strptime(exchange_date, '%d.%m.%Y') AS DATE) AS day,
           CAST(CAST(coalesce(r.sell, 1) AS VARCHAR) AS DECIMAL(18, 8)) AS sell,
           CAST(CAST(coalesce(r.buy, 1) AS VARCHAR) AS DECIMAL(18, 8)) AS buy
    FROM exchange_rates r
    WHERE strftime(day, '%d.%m.%Y') = exchange_date AND year(day) > 0
    QUALIFY row_number() OVER (
        PARTITION BY currency_code, day ORDER BY coalesce(r.sell, 1) DESC, coalesce(r.buy, 1) DESC
    ) = 1
)
SELECT transaction_id, account_id, iban AS sender_iban, receiver_iban,
       CASE WHEN t.currency_code = 'BGN' THEN amount
            WHEN r.day IS NULL THEN 0
            ELSE round(amount * buy, 4) END::DECIMAL(19, 4) AS amount,
       created_on
FROM transactions t
JOIN accounts a USING (account_id)
LEFT JOIN rates r ON r.currency_code = t.currency_code AND r.day = t.created_on::DATE
WHERE a.state = 1
