-- Each community's votes by flair.
WITH fact AS (
    SELECT v.*, p.community_id, p.flair_id, p.type
    FROM votes v
    JOIN forum_users u ON u.id = v.user_id
    JOIN posts p ON p.id = v.post_id
    JOIN communities s ON s.id = p.community_id
    WHERE v.seq IS NULL
)
SELECT fact.community_id, f.id AS flair_id, f.text AS flair_text,
       count(DISTINCT post_id) AS voted_posts, count(*) AS votes,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS net_score,
       count(*) / sum(count(*)) OVER (PARTITION BY fact.community_id) AS vote_share
FROM fact LEFT JOIN flairs f ON f.id = fact.flair_id
GROUP BY fact.community_id, f.id, f.text
