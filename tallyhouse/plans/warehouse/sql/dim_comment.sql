-- The comment dimension.
SELECT row_number() OVER (ORDER BY post_id, seq) AS comment_key, post_id, seq, user_id,
       CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS created_date_key
FROM post_comments
