-- One typed rate per currency and day.
WITH parsed AS (
    SELECT currency_code, CAST(try_strptime(exchange_date, '%d.%m.%Y') AS DATE) AS day,
           coalesce(buy, 1) AS buy, coalesce(sell, 1) AS sell
    FROM exchange_rates
    WHERE currency_code IS NOT NULL AND strftime(day, '%d.%m.%Y') = exchange_date AND year(day) > 0
)
SELECT currency_code, day AS exchange_date, buy, sell,
       count(*) OVER (PARTITION BY currency_code, day) AS source_rows
FROM parsed
QUALIFY row_number() OVER (PARTITION BY currency_code, day ORDER BY sell DESC, buy DESC) = 1
