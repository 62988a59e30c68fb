-- The transaction fact with the keys of its dimensions.
WITH transactions AS (SELECT DISTINCT * FROM bank_transactions),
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
),
dated AS (
    SELECT *, (SELECT max(day) FROM rates r
               WHERE r.currency_code = t.currency_code AND r.currency_code <> 'BGN'
                 AND r.day <= t.day) AS rate_date
    FROM (SELECT *, created_on::DATE AS day FROM transactions) t
),
accounts AS (
    SELECT account_id, lower(rtrim(iban, ' ')) AS iban,
           dense_rank() OVER (ORDER BY account_id) AS sender_key,
           dense_rank() OVER (ORDER BY client_id) AS client_key,
           dense_rank() OVER (ORDER BY bank_code) AS branch_key,
           dense_rank() OVER (ORDER BY account_type) AS type_key
    FROM (SELECT DISTINCT * FROM bank_accounts)
),
currencies AS (
    SELECT currency_code, row_number() OVER (ORDER BY currency_code) AS currency_key
    FROM (SELECT currency_code FROM bank_accounts UNION SELECT currency_code FROM transactions)
    WHERE currency_code IS NOT NULL
)
SELECT transaction_id, CAST(strftime(created_on, '%Y%m%d') AS INTEGER) AS date_key, sender_key,
       (SELECT min(sender_key) FROM accounts
        WHERE iban = lower(rtrim(t.receiver_iban, ' '))) AS receiver_key,
       client_key, branch_key, type_key, currency_key, state, amount,
       if(t.currency_code = 'BGN', amount, round(amount * sell, 4))::DECIMAL(38, 4) AS amount_bgn
FROM dated t
JOIN accounts a USING (account_id)
LEFT JOIN currencies c ON c.currency_code = t.currency_code
LEFT JOIN rates r ON r.currency_code = t.currency_code AND r.day = t.rate_date
