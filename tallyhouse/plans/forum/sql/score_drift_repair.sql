-- The posts and comments whose stored score differs from their votes.
WITH rated AS (
    SELECT id AS post_id, NULL::BIGINT AS seq, score FROM posts
    UNION ALL SELECT post_id, seq, score FROM post_comments
)
SELECT r.post_id, r.seq, r.score AS stored_score,
       CAST(coalesce(sum(v.value), 0) AS BIGINT) AS true_score
FROM rated r
LEFT JOIN votes v ON v.post_id = r.post_id AND v.seq IS NOT DISTINCT FROM r.seq
GROUP BY r.post_id, r.seq, r.score
HAVING stored_score IS DISTINCT FROM true_score
