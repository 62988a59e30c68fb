-- The comment-vote fact.
WITH user_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS user_key FROM forum_users),
sub_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS sub_key FROM communities),
post_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS post_key FROM posts),
comment_keys AS (
    SELECT *, row_number() OVER (ORDER BY post_id, seq) AS comment_key FROM post_comments
)
SELECT CAST(strftime(v.voted_at, '%Y%m%d') AS INTEGER) AS date_key,
       user_key, sub_key, post_key, comment_key, v.value AS vote_value, 1::BIGINT AS vote_count
FROM votes v
JOIN user_keys u ON u.id = v.user_id
JOIN post_keys p ON p.id = v.post_id
JOIN sub_keys s ON s.id = p.community_id
JOIN comment_keys c ON c.post_id = v.post_id AND c.seq = v.seq
