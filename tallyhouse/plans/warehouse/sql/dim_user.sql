-- The user dimension.
SELECT row_number() OVER (ORDER BY id) AS user_key, id AS user_id, username, status
FROM forum_users
