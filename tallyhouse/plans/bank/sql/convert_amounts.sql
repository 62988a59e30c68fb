-- Every transaction at the sell and the buy rate of its day.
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
)
SELECT transaction_id, r.day IS NOT NULL AS rate_found,
       if(rate_found, round(amount * sell, 4), 0)::DECIMAL(19, 4) AS sell_amount,
       if(rate_found, round(amount * buy, 4), 0)::DECIMAL(19, 4) AS buy_amount
FROM transactions t
LEFT JOIN rates r ON r.currency_code = t.currency_code AND r.day = t.created_on::DATE
