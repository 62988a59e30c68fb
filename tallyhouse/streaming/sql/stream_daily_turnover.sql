-- Each branch's turnover in BGN per day.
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
),
valued AS (
    SELECT bank_code, created_on::DATE AS turnover_date,
           if(t.currency_code = 'BGN', amount, round(amount * sell, 4)) AS value
    FROM transactions t
    JOIN accounts a USING (account_id)
    LEFT JOIN rates r ON r.currency_code = t.currency_code AND r.day = t.created_on::DATE
    WHERE a.state = 1 AND amount IS NOT NULL AND created_on IS NOT NULL
)
SELECT bank_code, turnover_date, count(*) AS transaction_count,
       count(*) - count(value) AS unpriced_count,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38, 4)) AS total_bgn
FROM valued
GROUP BY bank_code, turnover_date
