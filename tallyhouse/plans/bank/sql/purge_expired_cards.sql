-- The cards that can't be deleted on 2025-12-31, and why.
WITH accounts AS (SELECT DISTINCT * FROM bank_accounts)
SELECT card_id, validation_date, c.state,
       if(validation_date::DATE < DATE '2025-12-31', 'referenced', 'still_valid') AS kept_because,
       count(account_id) AS accounts
FROM bank_cards c LEFT JOIN accounts USING (card_id)
GROUP BY card_id, validation_date, c.state
HAVING kept_because = 'still_valid' OR count(account_id) > 0
