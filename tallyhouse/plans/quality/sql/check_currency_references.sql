-- The rows in currencies that the bank has not registered.
WITH uses AS (
    SELECT 'exchange_rates' AS table_name, currency_code AS code,
           if(strftime(day, '%d.%m.%Y') = exchange_date AND year(day) > 0, day, NULL) AS day
    FROM (SELECT *, try_strptime(exchange_date, '%d.%m.%Y')::DATE AS day FROM exchange_rates)
    UNION ALL
    SELECT 'bank_accounts', currency_code, opened_at::DATE FROM (SELECT DISTINCT * FROM bank_accounts)
    UNION ALL
    SELECT 'bank_transactions', currency_code, created_on::DATE
    FROM (SELECT DISTINCT * FROM bank_transactions)
)
SELECT table_name, lower(rtrim(code, ' ')) AS currency_code, count(*) AS orphan_rows,
       min(day) AS first_day, max(day) AS last_day
FROM uses
WHERE currency_code NOT IN ('bgn', 'eur', 'usd', 'gbp')
GROUP BY ALL
