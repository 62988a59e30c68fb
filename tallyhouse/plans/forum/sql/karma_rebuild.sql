-- The votes that each user's posts and comments received.
WITH parts AS (
    SELECT u.id AS user_id,
           (SELECT CAST(coalesce(sum(v.value), 0) AS BIGINT)
            FROM posts p JOIN votes v ON v.post_id = p.id AND v.seq IS NULL
            WHERE p.user_id = u.id) AS post_karma,
           (SELECT CAST(coalesce(sum(v.value), 0) AS BIGINT)
            FROM post_comments c JOIN votes v USING (post_id, seq)
            WHERE c.user_id = u.id) AS comment_karma
    FROM forum_users u
)
SELECT *, post_karma + comment_karma AS karma FROM parts
