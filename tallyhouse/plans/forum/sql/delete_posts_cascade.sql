-- The rows that the delete_post and delete_comment calls remove.
WITH gone_posts AS (
    SELECT * FROM posts WHERE id IN (SELECT post_id FROM forum_calls WHERE op = 'delete_post')
),
gone_comments AS (
    SELECT * FROM post_comments c
    WHERE post_id IN (SELECT id FROM gone_posts) OR EXISTS (
        SELECT 1 FROM forum_calls k WHERE op = 'delete_comment' AND k.post_id = c.post_id AND k.seq = c.seq
    )
)
SELECT 'posts' AS table_name, id AS post_id, NULL::BIGINT AS seq, user_id FROM gone_posts
UNION ALL SELECT 'post_comments', post_id, seq, user_id FROM gone_comments
UNION ALL
SELECT 'votes', post_id, seq, user_id FROM votes v
WHERE post_id IN (SELECT id FROM gone_posts)
   OR EXISTS (SELECT 1 FROM gone_comments c WHERE c.post_id = v.post_id AND c.seq = v.seq)
