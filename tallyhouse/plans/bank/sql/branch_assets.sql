-- Each branch's active balances in BGN at the last rates of 2025.
WITH accounts AS (SELECT DISTINCT * FROM bank_accounts),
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
latest AS (
    SELECT currency_code, sell FROM rates WHERE day <= DATE '2025-12-31' AND currency_code <> 'BGN'
    QUALIFY day = max(day) OVER (PARTITION BY currency_code)
    UNION ALL SELECT 'BGN', 1
)
SELECT bank_code, count(DISTINCT client_id) AS clients, count(*) AS accounts,
       count(*) - count(sell) AS unpriced_accounts,
       coalesce(sum(round(balance * sell, 4)), 0)::DECIMAL(38, 4) AS total_bgn,
       sum(least(round(balance * sell, 4), 0))::DECIMAL(38, 4) AS overdrawn_bgn
FROM accounts LEFT JOIN latest USING (currency_code)
WHERE state = 1
GROUP BY bank_code
