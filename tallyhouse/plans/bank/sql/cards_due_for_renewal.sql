-- The cards in use that expire at most 60 days after 2025-12-31.
SELECT DISTINCT account_id, first_name, last_name, rtrim(card_number, ' ')[-4:] AS card_ending,
       validation_date, (validation_date::DATE - DATE '2025-12-31')::INTEGER AS days_left
FROM bank_accounts JOIN bank_cards USING (card_id, state)
WHERE state = 1 AND days_left <= 60
