-- The community dimension.
SELECT row_number() OVER (ORDER BY id) AS sub_key, id AS sub_id, name, is_private
FROM communities
