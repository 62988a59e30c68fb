-- Vote totals for every subset of community, post type and month.
WITH fact AS (
    SELECT v.*, p.community_id, p.flair_id, p.type
    FROM votes v
    JOIN forum_users u ON u.id = v.user_id
    JOIN posts p ON p.id = v.post_id
    JOIN communities s ON s.id = p.community_id
    WHERE v.seq IS NULL
)
SELECT grouping(community_id, type, month_key)::INTEGER AS total_level,
       community_id, type, month_key, count(*) AS votes,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS net_score, count(DISTINCT user_id) AS voters
FROM (SELECT *, CAST(strftime(voted_at, '%Y%m') AS INTEGER) AS month_key FROM fact)
GROUP BY CUBE (community_id, type, month_key)
HAVING count(*) > 0
