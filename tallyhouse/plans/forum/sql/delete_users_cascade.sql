-- The posts and comments that lose votes when the users who wrote nothing go.
WITH requested AS (
    SELECT id FROM forum_users WHERE id IN (SELECT user_id FROM forum_calls WHERE op = 'delete_user')
),
writings AS (
    SELECT 'posts' AS table_name, id AS post_id, NULL::BIGINT AS seq, user_id FROM posts
    UNION ALL SELECT 'post_comments', post_id, seq, user_id FROM post_comments
),
gone AS (FROM requested EXCEPT SELECT user_id FROM writings)
SELECT v.post_id, v.seq, count(gone.id) AS removed_votes,
       CAST(coalesce(sum(v.value) FILTER (gone.id IS NULL), 0) AS BIGINT) AS score
FROM votes v
JOIN writings w ON w.post_id = v.post_id AND w.seq IS NOT DISTINCT FROM v.seq
LEFT JOIN gone ON gone.id = v.user_id
GROUP BY v.post_id, v.seq
HAVING removed_votes > 0
