-- The posts and comments that block deleting the requested users.
WITH requested AS (
    SELECT id FROM forum_users WHERE id IN (SELECT user_id FROM forum_calls WHERE op = 'delete_user')
),
writings AS (
    SELECT 'posts' AS table_name, id AS post_id, NULL::BIGINT AS seq, user_id FROM posts
    UNION ALL SELECT 'post_comments', post_id, seq, user_id FROM post_comments
)
SELECT * FROM writings WHERE user_id IN (FROM requested)
