-- The posts that the add_post calls append.
SELECT event_id,
       (SELECT coalesce(max(id), 0) FROM posts) + row_number() OVER (ORDER BY called_at, event_id) AS id,
       user_id, community_id, NULL::BIGINT AS flair_id, left(title, 255) AS title, content,
       'text' AS type, called_at AS created_at, 0::BIGINT AS score
FROM (SELECT DISTINCT * FROM forum_calls WHERE op = 'add_post')
WHERE user_id IN (SELECT id FROM forum_users) AND community_id IN (SELECT id FROM communities)
