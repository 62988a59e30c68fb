-- Each post's stored score with the comments and votes of its first day.
WITH user_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS user_key FROM forum_users),
sub_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS sub_key FROM communities),
flair_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS flair_key FROM flairs),
post_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS post_key FROM posts),
commented AS (
    SELECT p.id, count(*) AS n
    FROM posts p JOIN post_comments c ON c.post_id = p.id
    WHERE date_diff('day', p.created_at, c.created_at) = 0
    GROUP BY p.id
),
voted AS (
    SELECT p.id, count(*) AS n
    FROM posts p JOIN votes v ON v.post_id = p.id AND v.seq IS NULL
    WHERE date_diff('day', p.created_at, v.voted_at) = 0
    GROUP BY p.id
)
SELECT CAST(strftime(p.created_at, '%Y%m%d') AS INTEGER) AS date_key,
       sub_key, post_key, user_key, flair_key, p.score AS post_score,
       coalesce(commented.n, 0) AS comment_count, coalesce(voted.n, 0) AS vote_count
FROM post_keys p
JOIN user_keys u ON u.id = p.user_id
JOIN sub_keys s ON s.id = p.community_id
LEFT JOIN flair_keys f ON f.id = p.flair_id
LEFT JOIN commented ON commented.id = p.id
LEFT JOIN voted ON voted.id = p.id
