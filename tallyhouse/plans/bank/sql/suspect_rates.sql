-- The daily rates whose sell times buy is more than 5% away from 1.
WITH parsed AS (
    SELECT currency_code, CAST(try_strptime(exchange_date, '%d.%m.%Y') AS DATE) AS day,
           coalesce(buy, 1) AS buy, coalesce(sell, 1) AS sell
    FROM exchange_rates
    WHERE currency_code IS NOT NULL AND strftime(day, '%d.%m.%Y') = exchange_date AND year(day) > 0
)
SELECT currency_code, day AS exchange_date, sell, buy, sell * buy AS round_trip,
       (SELECT count(DISTINCT transaction_id) FROM bank_transactions t
        WHERE t.currency_code = parsed.currency_code AND created_on::DATE = day) AS transaction_count
FROM parsed
QUALIFY row_number() OVER (PARTITION BY currency_code, day ORDER BY sell DESC, buy DESC) = 1
    AND abs(round_trip - 1) > 0.05
