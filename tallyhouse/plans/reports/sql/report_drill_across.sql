-- The measures of the three facts per community and month.
WITH fact AS (
    SELECT v.*, p.community_id, p.flair_id, p.type
    FROM votes v
    JOIN forum_users u ON u.id = v.user_id
    JOIN posts p ON p.id = v.post_id
    JOIN communities s ON s.id = p.community_id
    WHERE v.seq IS NULL
),
comment_fact AS (
    SELECT v.*, p.community_id, c.user_id AS author_id
    FROM votes v
    JOIN forum_users u ON u.id = v.user_id
    JOIN posts p ON p.id = v.post_id
    JOIN communities s ON s.id = p.community_id
    JOIN post_comments c ON c.post_id = v.post_id AND c.seq = v.seq
),
post_fact AS (
    SELECT * FROM posts
    WHERE user_id IN (SELECT id FROM forum_users) AND community_id IN (SELECT id FROM communities)
),
posting AS (
    SELECT community_id, CAST(strftime(created_at, '%Y%m') AS INTEGER) AS month_key,
           count(*) AS n, sum(score) AS total,
           sum((SELECT count(*) FROM post_comments c
                WHERE c.post_id = p.id AND c.created_at::DATE = p.created_at::DATE)) AS comments
    FROM post_fact p WHERE created_at IS NOT NULL GROUP BY 1, 2
),
on_posts AS (
    SELECT community_id, CAST(strftime(voted_at, '%Y%m') AS INTEGER) AS month_key,
           count(*) AS n, sum(value) AS total
    FROM fact WHERE voted_at IS NOT NULL GROUP BY 1, 2
),
on_comments AS (
    SELECT community_id, CAST(strftime(voted_at, '%Y%m') AS INTEGER) AS month_key,
           count(*) AS n, sum(value) AS total
    FROM comment_fact WHERE voted_at IS NOT NULL GROUP BY 1, 2
)
SELECT community_id, month_key,
       coalesce(posting.n, 0) AS posts,
       coalesce(posting.total, 0)::BIGINT AS stored_score,
       coalesce(posting.comments, 0)::BIGINT AS first_day_comments,
       coalesce(on_posts.n, 0) AS post_votes,
       coalesce(on_posts.total, 0)::BIGINT AS post_net_score,
       coalesce(on_comments.n, 0) AS comment_votes,
       coalesce(on_comments.total, 0)::BIGINT AS comment_net_score
FROM posting
FULL JOIN on_posts USING (community_id, month_key)
FULL JOIN on_comments USING (community_id, month_key)
