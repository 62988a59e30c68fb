-- The post dimension.
SELECT row_number() OVER (ORDER BY id) AS post_key, id AS post_id, title, type,
       CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS created_date_key,
       user_id, community_id AS sub_id, flair_id
FROM posts
