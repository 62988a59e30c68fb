-- Two sample comments per post, spread over the users.
WITH user_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS user_key FROM forum_users),
post_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS post_key FROM posts),
slots AS (SELECT id AS post_id, post_key, unnest([1, 2])::BIGINT AS seq FROM post_keys),
dealt AS MATERIALIZED (
    SELECT *, 1 + (post_key + seq) % (SELECT max(user_key) FROM user_keys) AS user_key FROM slots
)
SELECT post_id, seq, u.id AS user_id, 'Comment ' || post_id || '-' || seq AS content,
       0::BIGINT AS score, 0 AS depth
FROM dealt JOIN user_keys u USING (user_key)
