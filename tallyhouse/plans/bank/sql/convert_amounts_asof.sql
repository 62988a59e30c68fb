-- Every transaction in BGN at the last sell rate known on its day.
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
)
SELECT transaction_id, rate_date,
       if(t.currency_code = 'BGN', amount, round(amount * sell, 4))::DECIMAL(19, 4) AS amount_bgn
FROM dated t LEFT JOIN rates r ON r.currency_code = t.currency_code AND r.day = t.rate_date
