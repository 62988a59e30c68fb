-- The comments that the add_comment calls append.
SELECT event_id, post_id,
       (SELECT coalesce(max(s.seq), 0) FROM post_comments s WHERE s.post_id = c.post_id)
           + row_number() OVER (PARTITION BY post_id ORDER BY called_at, event_id) AS seq,
       user_id, content, called_at AS created_at, 0::BIGINT AS score, 0 AS depth
FROM (SELECT DISTINCT * FROM forum_calls WHERE op = 'add_comment') c
WHERE user_id IN (SELECT id FROM forum_users) AND post_id IN (SELECT id FROM posts)
