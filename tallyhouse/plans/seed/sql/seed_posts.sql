-- Four sample posts per user, dealt in turn to the users and communities.
WITH authors AS (SELECT list(id ORDER BY id) AS ids FROM forum_users),
places AS (SELECT list(id ORDER BY id) AS ids FROM communities),
dealt AS (
    SELECT turn + 1 AS id,
           (SELECT ids[turn % len(ids) + 1] FROM authors) AS user_id,
           (SELECT ids[turn % len(ids) + 1] FROM places) AS community_id
    FROM (SELECT unnest(range(4 * count(*))) AS turn FROM forum_users)
),
first_flairs AS (SELECT community_id, min(id) AS flair_id FROM flairs GROUP BY community_id)
SELECT id, user_id, community_id, flair_id, 'Post ' || id AS title, 'Body of post ' || id AS content,
       CASE WHEN id % 10 < 2 THEN 'image' WHEN id % 10 < 4 THEN 'link' ELSE 'text' END AS type,
       0::BIGINT AS score
FROM dealt LEFT JOIN first_flairs USING (community_id)
WHERE community_id IS NOT NULL
