-- The flair dimension.
SELECT row_number() OVER (ORDER BY id) AS flair_key, id AS flair_id, community_id AS sub_id, text
FROM flairs
