-- Fact rows per date outside 2025.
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
dated AS (
    SELECT 'fact_post_vote' AS fact, voted_at AS time FROM fact
    UNION ALL SELECT 'fact_comment_vote', voted_at FROM comment_fact
    UNION ALL SELECT 'fact_post_daily', created_at FROM post_fact
)
SELECT fact, CAST(strftime(time, '%Y%m%d') AS INTEGER) AS date_key, count(*) AS fact_rows
FROM dated
WHERE year(time) <> 2025
GROUP BY ALL
