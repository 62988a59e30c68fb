-- Votes and net score per member of each of the four charts.
WITH fact AS (
    SELECT v.*, p.community_id, p.flair_id, p.type
    FROM votes v
    JOIN forum_users u ON u.id = v.user_id
    JOIN posts p ON p.id = v.post_id
    JOIN communities s ON s.id = p.community_id
    WHERE v.seq IS NULL
),
shown AS (
    SELECT 'day' AS chart, CAST(strftime(voted_at, '%Y%m%d') AS BIGINT) AS member,
           strftime(voted_at, '%Y-%m-%d') AS label, value
    FROM fact WHERE year(voted_at) = 2025
    UNION ALL SELECT 'community', id, name, value FROM fact JOIN communities ON id = community_id
    UNION ALL SELECT 'flair', id, text, value FROM fact JOIN flairs ON id = flair_id
    UNION ALL SELECT 'top_post', id, title, value FROM fact JOIN posts ON id = post_id
)
SELECT chart, member, label, count(*) AS votes, CAST(coalesce(sum(value), 0) AS BIGINT) AS net_score
FROM shown
GROUP BY chart, member, label
QUALIFY chart <> 'top_post'
     OR row_number() OVER (PARTITION BY chart ORDER BY net_score DESC, member) <= 100
