-- The foreign currencies and days that have transactions but no rate.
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
gaps AS (
    SELECT currency_code, created_on::DATE AS gap_date, count(*) AS transaction_count,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 4)) AS total_amount
    FROM transactions t
    ANTI JOIN rates r ON r.currency_code = t.currency_code AND r.day = t.created_on::DATE
    WHERE created_on IS NOT NULL AND currency_code <> 'BGN'
    GROUP BY ALL
)
SELECT *, (SELECT max(day) FROM rates r
           WHERE r.currency_code = gaps.currency_code AND r.day < gap_date) AS last_quoted
FROM gaps
