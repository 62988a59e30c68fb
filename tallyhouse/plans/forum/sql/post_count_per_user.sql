-- The number of posts of each user.
SELECT u.id AS user_id, count(p.id) AS post_count
FROM forum_users u LEFT JOIN posts p ON p.user_id = u.id
GROUP BY u.id
