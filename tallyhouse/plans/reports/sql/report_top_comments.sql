-- The three best comments under each post.
WITH comment_fact AS (
    SELECT v.*, p.community_id, c.user_id AS author_id
    FROM votes v
    JOIN forum_users u ON u.id = v.user_id
    JOIN posts p ON p.id = v.post_id
    JOIN communities s ON s.id = p.community_id
    JOIN post_comments c ON c.post_id = v.post_id AND c.seq = v.seq
),
totals AS (
    SELECT post_id, seq, author_id, count(*) AS votes,
           CAST(coalesce(sum(value), 0) AS BIGINT) AS net_score
    FROM comment_fact GROUP BY ALL
)
SELECT post_id,
       row_number() OVER (PARTITION BY post_id ORDER BY net_score DESC, seq)::INTEGER AS place,
       seq, author_id, votes, net_score
FROM totals
QUALIFY place <= 3
