-- The rows that are dated before a row that they refer to.
WITH parents (column_name, parent_key, parent_time) AS (
    SELECT 'user_id', [id], created_at FROM forum_users
    UNION SELECT 'community_id', [id], created_at FROM communities
    UNION SELECT 'post_id', [id], created_at FROM posts
    UNION SELECT 'seq', [post_id, seq], created_at FROM post_comments
    UNION SELECT 'account_id', [account_id], opened_at FROM bank_accounts
),
children (table_name, row_key, row_time, refers_to) AS (
    SELECT 'posts', id::VARCHAR, created_at, MAP {'user_id': [user_id], 'community_id': [community_id]}
    FROM posts
    UNION ALL
    SELECT 'post_comments', post_id || ':' || seq, created_at,
           MAP {'user_id': [user_id], 'post_id': [post_id]}
    FROM post_comments
    UNION ALL
    SELECT 'subscriptions', user_id || ':' || community_id, since,
           MAP {'user_id': [user_id], 'community_id': [community_id]}
    FROM subscriptions
    UNION ALL
    SELECT 'votes', concat_ws(':', user_id, post_id, seq), voted_at,
           if(seq IS NULL, MAP {'user_id': [user_id], 'post_id': [post_id]},
                           MAP {'user_id': [user_id], 'seq': [post_id, seq]})
    FROM votes
    UNION ALL
    SELECT DISTINCT 'bank_transactions', transaction_id::VARCHAR, created_on,
           MAP {'account_id': [account_id]}
    FROM bank_transactions
),
links AS (
    SELECT *, unnest(map_keys(refers_to)) AS column_name, unnest(map_values(refers_to)) AS parent_key
    FROM children
)
SELECT table_name, row_key, column_name, row_time, parent_time
FROM links JOIN parents USING (column_name, parent_key)
WHERE row_time < parent_time
