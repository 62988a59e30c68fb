-- The pairs of users who upvoted each other's posts.
WITH given AS (
    SELECT v.user_id AS voter, p.user_id AS author, count(*) AS upvotes,
           count(*) / sum(count(*)) OVER (PARTITION BY v.user_id) AS share
    FROM votes v JOIN posts p ON p.id = v.post_id
    WHERE seq IS NULL AND value = 1 AND voter <> author
      AND voter IN (SELECT id FROM forum_users) AND author IN (SELECT id FROM forum_users)
    GROUP BY voter, author
)
SELECT a.voter AS user_a, b.voter AS user_b, a.upvotes AS upvotes_by_a, b.upvotes AS upvotes_by_b,
       least(a.share, b.share) AS mutuality
FROM given a JOIN given b ON a.author = b.voter AND b.author = a.voter
WHERE user_a < user_b
