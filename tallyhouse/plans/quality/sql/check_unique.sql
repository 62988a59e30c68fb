-- The key values that several rows hold.
WITH held AS (
    SELECT 'forum_users.username' AS rule, lower(rtrim(username, ' ')) AS key_value FROM forum_users
    UNION ALL SELECT 'communities.name', lower(rtrim(name, ' ')) FROM communities
    UNION ALL SELECT 'bank_accounts.account_id', account_id::VARCHAR FROM bank_accounts
    UNION ALL SELECT 'bank_transactions.transaction_id', transaction_id::VARCHAR FROM bank_transactions
    UNION ALL
    SELECT 'forum_calls.post_vote', user_id || ':' || post_id
    FROM forum_calls WHERE op = 'vote' AND seq IS NULL
)
SELECT rule, key_value, count(*) AS row_count
FROM held
WHERE key_value IS NOT NULL
GROUP BY rule, key_value
HAVING row_count > 1
