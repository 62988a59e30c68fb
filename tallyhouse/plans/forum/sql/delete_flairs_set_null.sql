-- Every post's flair after the delete_flair calls.
WITH gone AS (
    SELECT id FROM flairs WHERE id IN (SELECT flair_id FROM forum_calls WHERE op = 'delete_flair')
)
SELECT p.id AS post_id, community_id, if(gone.id IS NULL, flair_id, NULL) AS flair_id,
       gone.id IS NOT NULL AS cleared
FROM posts p LEFT JOIN gone ON gone.id = p.flair_id
