-- The source rows of each fact by outcome.
WITH outcomes AS (
    SELECT if(v.seq IS NULL, 'fact_post_vote', 'fact_comment_vote') AS fact,
           CASE WHEN v.user_id NOT IN (SELECT id FROM forum_users) THEN 'unknown_user'
                WHEN p.id IS NULL THEN 'unknown_post'
                WHEN v.seq IS NOT NULL AND c.seq IS NULL THEN 'unknown_comment'
                WHEN p.community_id NOT IN (SELECT id FROM communities) THEN 'unknown_community'
                ELSE 'loaded' END AS outcome,
           v.value AS measure
    FROM votes v
    LEFT JOIN posts p ON p.id = v.post_id
    LEFT JOIN post_comments c ON c.post_id = v.post_id AND c.seq = v.seq
    UNION ALL
    SELECT 'fact_post_daily',
           CASE WHEN user_id NOT IN (SELECT id FROM forum_users) THEN 'unknown_user'
                WHEN community_id NOT IN (SELECT id FROM communities) THEN 'unknown_community'
                ELSE 'loaded' END,
           score
    FROM posts
)
SELECT fact, outcome, count(*) AS source_rows, CAST(coalesce(sum(measure), 0) AS BIGINT) AS measure
FROM outcomes
GROUP BY fact, outcome
