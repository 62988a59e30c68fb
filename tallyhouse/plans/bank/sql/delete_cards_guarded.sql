-- The outcome of deleting each expiry month's cards on 2025-12-31.
WITH months AS (
    SELECT CAST(date_trunc('month', validation_date) AS DATE) AS expiry_month, count(*) AS cards,
           count(*) FILTER (validation_date::DATE >= DATE '2025-12-31') AS valid_cards,
           count(*) FILTER (card_id IN (SELECT card_id FROM bank_accounts)) AS referenced_cards
    FROM bank_cards
    GROUP BY expiry_month
)
SELECT expiry_month,
       CASE WHEN valid_cards > 0 THEN 'still_valid'
            WHEN referenced_cards > 0 THEN 'referenced'
            ELSE 'deleted' END AS outcome,
       cards, valid_cards, referenced_cards, if(outcome = 'deleted', cards, 0) AS deleted_cards
FROM months
