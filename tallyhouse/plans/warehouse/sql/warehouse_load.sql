-- The sizes of the nine warehouse tables.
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
sizes AS (
    SELECT 365 AS date_rows
    UNION ALL BY NAME SELECT count(*) AS user_rows FROM forum_users
    UNION ALL BY NAME SELECT count(*) AS sub_rows FROM communities
    UNION ALL BY NAME SELECT count(*) AS flair_rows FROM flairs
    UNION ALL BY NAME SELECT count(*) AS post_rows FROM posts
    UNION ALL BY NAME SELECT count(*) AS comment_rows FROM post_comments
    UNION ALL BY NAME SELECT count(*) AS post_vote_rows FROM fact
    UNION ALL BY NAME SELECT count(*) AS comment_vote_rows FROM comment_fact
    UNION ALL BY NAME SELECT count(*) AS post_daily_rows FROM post_fact
)
SELECT CAST(max(COLUMNS(*)) AS BIGINT) FROM sizes
