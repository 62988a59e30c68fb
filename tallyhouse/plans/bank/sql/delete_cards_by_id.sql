-- The cards of each number that has a closed card, and whether they may all be deleted.
WITH requested AS (
    SELECT min(card_id) OVER number AS request_id, card_id,
           validation_date::DATE >= DATE '2025-12-31' AS is_valid,
           (SELECT count(DISTINCT account_id) FROM bank_accounts a WHERE a.card_id = c.card_id) AS accounts
    FROM bank_cards c
    WINDOW number AS (PARTITION BY replace(card_number, ' ', ''))
    QUALIFY bool_or(state = 0) OVER number
)
SELECT *, CASE WHEN bool_or(is_valid) OVER request THEN 'still_valid'
               WHEN sum(accounts) OVER request > 0 THEN 'referenced'
               ELSE 'deleted' END AS outcome
FROM requested
WINDOW request AS (PARTITION BY request_id)
