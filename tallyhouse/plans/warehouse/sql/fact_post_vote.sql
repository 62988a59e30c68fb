-- The post-vote fact.
WITH user_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS user_key FROM forum_users),
sub_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS sub_key FROM communities),
flair_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS flair_key FROM flairs),
post_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS post_key FROM posts)
SELECT CAST(strftime(v.voted_at, '%Y%m%d') AS INTEGER) AS date_key,
       user_key, sub_key, post_key, flair_key, v.value AS vote_value, 1::BIGINT AS vote_count
FROM votes v
JOIN user_keys u ON u.id = v.user_id
JOIN post_keys p ON p.id = v.post_id
JOIN sub_keys s ON s.id = p.community_id
LEFT JOIN flair_keys f ON f.id = p.flair_id
WHERE v.seq IS NULL
