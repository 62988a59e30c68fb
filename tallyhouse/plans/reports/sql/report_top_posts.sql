-- The ten best posts of each community.
WITH fact AS (
    SELECT v.*, p.community_id, p.flair_id, p.type
    FROM votes v
    JOIN forum_users u ON u.id = v.user_id
    JOIN posts p ON p.id = v.post_id
    JOIN communities s ON s.id = p.community_id
    WHERE v.seq IS NULL
),
totals AS (
    SELECT post_id, count(*) AS votes, CAST(coalesce(sum(value), 0) AS BIGINT) AS net_score
    FROM fact GROUP BY post_id
)
SELECT community_id,
       row_number() OVER (PARTITION BY community_id ORDER BY net_score DESC, post_id)::INTEGER AS place,
       post_id, title, u.username AS author, votes, net_score
FROM totals
JOIN posts p ON p.id = post_id
LEFT JOIN forum_users u ON u.id = p.user_id
QUALIFY place <= 10
