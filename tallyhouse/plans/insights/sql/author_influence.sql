-- Twenty steps of weighted PageRank over the upvotes on posts.
WITH RECURSIVE upvotes AS (
    SELECT v.user_id AS src, p.user_id AS dst, 1 / count(*) OVER (PARTITION BY v.user_id) AS share
    FROM votes v JOIN posts p ON p.id = v.post_id
    WHERE seq IS NULL AND value = 1 AND v.user_id <> p.user_id
      AND v.user_id IN (SELECT id FROM forum_users) AND p.user_id IN (SELECT id FROM forum_users)
),
flows AS (
    SELECT src, dst, share, 0 AS spread FROM upvotes
    UNION ALL SELECT id, id, 0, if(id IN (SELECT src FROM upvotes), 0, 1) FROM forum_users
),
ranks (step, user_id, influence) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM forum_users
    UNION ALL
    SELECT step + 1, dst,
           (0.15 + 0.85 * sum(sum(influence * spread)) OVER ()) / count(*) OVER ()
               + 0.85 * sum(influence * share)
    FROM ranks JOIN flows ON src = user_id
    WHERE step < 20
    GROUP BY step, dst
)
SELECT user_id, influence FROM ranks WHERE step = 20
