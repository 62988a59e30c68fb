-- The required values that calls and transactions lack.
WITH findings AS (
    SELECT 'forum_calls' AS table_name, event_id AS row_id, unnest([
        if(user_id IS NULL AND op IN ('vote', 'unvote', 'add_post', 'add_comment', 'subscribe',
                                      'unsubscribe', 'delete_user'), 'user_id', NULL),
        if(post_id IS NULL AND op IN ('vote', 'unvote', 'add_comment', 'delete_post',
                                      'delete_comment'), 'post_id', NULL),
        if(community_id IS NULL AND op IN ('add_post', 'subscribe', 'unsubscribe',
                                           'delete_community'), 'community_id', NULL),
        if(seq IS NULL AND op = 'delete_comment', 'seq', NULL),
        if(flair_id IS NULL AND op = 'delete_flair', 'flair_id', NULL)
    ]) AS column_name
    FROM forum_calls
    UNION ALL
    SELECT 'bank_transactions', transaction_id, unnest([
        if(account_id IS NULL, 'account_id', NULL),
        if(receiver_iban IS NULL, 'receiver_iban', NULL),
        if(amount IS NULL, 'amount', NULL),
        if(currency_code IS NULL, 'currency_code', NULL),
        if(created_on IS NULL, 'created_on', NULL),
        if(state IS NULL, 'state', NULL)
    ])
    FROM bank_transactions
)
SELECT DISTINCT * FROM findings WHERE column_name IS NOT NULL
