-- Each account's side of the booked transfers, with the balance after it.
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
receivers AS (
    SELECT *, lower(rtrim(iban, ' ')) AS iban_key FROM accounts
    QUALIFY row_number() OVER (PARTITION BY iban_key ORDER BY account_id) = 1
),
due AS (
    SELECT * FROM transactions
    WHERE state = 1 AND amount IS NOT NULL AND account_id IN (SELECT account_id FROM accounts)
),
sides AS (
    SELECT due.*, 'sent' AS side, a.account_id AS party, a.currency_code AS party_code
    FROM due JOIN accounts a ON a.account_id = due.account_id
    UNION ALL
    SELECT due.*, 'received', r.account_id, r.currency_code
    FROM due JOIN receivers r ON r.iban_key = lower(rtrim(due.receiver_iban, ' '))
),
movements AS (
    SELECT party, side, transaction_id, created_on,
           if(t.currency_code = 'BGN', amount, round(amount * r.sell, 4)) AS in_bgn,
           CASE party_code WHEN t.currency_code THEN amount
                           WHEN 'BGN' THEN in_bgn
                           ELSE round(in_bgn * own.buy, 4) END AS moved
    FROM sides t
    LEFT JOIN rates r ON r.currency_code = t.currency_code AND r.day = t.created_on::DATE
    LEFT JOIN rates own ON own.currency_code = t.party_code AND own.day = t.created_on::DATE
    QUALIFY bool_and(moved IS NOT NULL) OVER (PARTITION BY transaction_id)
)
SELECT account_id, created_on, transaction_id, side,
       if(side = 'sent', -moved, moved)::DECIMAL(38, 4) AS amount,
       accounts.balance + sum(amount) OVER (
           PARTITION BY account_id ORDER BY created_on NULLS FIRST, transaction_id, side
       ) AS balance
FROM accounts JOIN movements ON party = account_id
