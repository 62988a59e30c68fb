-- Votes and voters per day of 2025 and over the week that ends on it.
WITH fact AS (
    SELECT v.*, p.community_id, p.flair_id, p.type
    FROM votes v
    JOIN forum_users u ON u.id = v.user_id
    JOIN posts p ON p.id = v.post_id
    JOIN communities s ON s.id = p.community_id
    WHERE v.seq IS NULL
),
calendar AS (
    SELECT DATE '2025-01-01' + range::INTEGER AS date_value FROM range(365)
)
SELECT date_value,
       count(*) FILTER (voted_at::DATE = date_value) AS votes,
       count(*) FILTER (voted_at::DATE = date_value AND value = 1) AS upvotes,
       count(*) FILTER (voted_at::DATE = date_value AND value = -1) AS downvotes,
       count(DISTINCT user_id) FILTER (voted_at::DATE = date_value) AS voters,
       count(user_id) AS votes_7d,
       count(DISTINCT user_id) AS voters_7d
FROM calendar LEFT JOIN fact ON voted_at::DATE BETWEEN date_value - 6 AND date_value
GROUP BY date_value
