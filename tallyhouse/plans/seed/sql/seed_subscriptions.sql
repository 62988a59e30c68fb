-- The first pairs of a user and a community, ten for every three users.
WITH user_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS user_key FROM forum_users),
sub_keys AS (SELECT *, row_number() OVER (ORDER BY id) AS sub_key FROM communities),
positions AS (
    SELECT unnest(range(count(*) * 10 // 3)) AS n, (SELECT max(sub_key) FROM sub_keys) AS width
    FROM forum_users
)
SELECT u.id AS user_id, s.id AS community_id
FROM positions
JOIN user_keys u ON u.user_key = n // width + 1
JOIN sub_keys s ON s.sub_key = n % width + 1
