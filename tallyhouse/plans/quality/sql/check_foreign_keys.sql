-- Every foreign key of the forum and the bank that names no parent.
WITH orphans (table_name, row_key, column_name, missing_id) AS (
    SELECT 'flairs', id::VARCHAR, 'community_id', community_id
    FROM flairs WHERE community_id NOT IN (SELECT id FROM communities)
    UNION
    SELECT 'posts', id::VARCHAR, 'user_id', user_id
    FROM posts WHERE user_id NOT IN (SELECT id FROM forum_users)
    UNION
    SELECT 'posts', id::VARCHAR, 'community_id', community_id
    FROM posts WHERE community_id NOT IN (SELECT id FROM communities)
    UNION
    SELECT 'posts', id::VARCHAR, 'flair_id', flair_id
    FROM posts WHERE flair_id NOT IN (SELECT id FROM flairs)
    UNION
    SELECT 'post_comments', post_id || ':' || seq, 'user_id', user_id
    FROM post_comments WHERE user_id NOT IN (SELECT id FROM forum_users)
    UNION
    SELECT 'post_comments', post_id || ':' || seq, 'post_id', post_id
    FROM post_comments WHERE post_id NOT IN (SELECT id FROM posts)
    UNION
    SELECT 'subscriptions', user_id || ':' || community_id, 'user_id', user_id
    FROM subscriptions WHERE user_id NOT IN (SELECT id FROM forum_users)
    UNION
    SELECT 'subscriptions', user_id || ':' || community_id, 'community_id', community_id
    FROM subscriptions WHERE community_id NOT IN (SELECT id FROM communities)
    UNION
    SELECT 'votes', concat_ws(':', user_id, post_id, seq), 'user_id', user_id
    FROM votes WHERE user_id NOT IN (SELECT id FROM forum_users)
    UNION
    SELECT 'votes', user_id || ':' || post_id, 'post_id', post_id
    FROM votes WHERE seq IS NULL AND post_id NOT IN (SELECT id FROM posts)
    UNION
    SELECT 'votes', concat_ws(':', user_id, post_id, seq), 'seq', seq
    FROM votes ANTI JOIN post_comments USING (post_id, seq)
    UNION
    SELECT 'bank_accounts', account_id::VARCHAR, 'card_id', card_id
    FROM bank_accounts WHERE card_id NOT IN (SELECT card_id FROM bank_cards)
    UNION
    SELECT 'bank_transactions', transaction_id::VARCHAR, 'account_id', account_id
    FROM bank_transactions WHERE account_id NOT IN (SELECT account_id FROM bank_accounts)
)
SELECT * FROM orphans WHERE missing_id IS NOT NULL
