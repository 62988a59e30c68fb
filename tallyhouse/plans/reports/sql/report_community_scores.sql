-- Each community's net score, trend and rank per month of 2025.
WITH fact AS (
    SELECT v.*, p.community_id, p.flair_id, p.type
    FROM votes v
    JOIN forum_users u ON u.id = v.user_id
    JOIN posts p ON p.id = v.post_id
    JOIN communities s ON s.id = p.community_id
    WHERE v.seq IS NULL
),
months AS (
    SELECT community_id, month(voted_at)::INTEGER AS month, count(*) AS votes,
           CAST(coalesce(sum(value), 0) AS BIGINT) AS net_score
    FROM fact WHERE year(voted_at) = 2025
    GROUP BY ALL
)
SELECT m.community_id, m.month, s.name, m.votes, m.net_score,
       if(m.month = 1, NULL, m.net_score - coalesce(previous.net_score, 0)) AS score_change,
       (SELECT sum(net_score)::BIGINT FROM months x
        WHERE x.community_id = m.community_id AND x.month <= m.month) AS ytd_score,
       (SELECT count(*)::INTEGER + 1 FROM months x
        WHERE x.month = m.month AND x.net_score > m.net_score) AS month_rank
FROM months m
JOIN communities s ON s.id = m.community_id
LEFT JOIN months previous ON previous.community_id = m.community_id AND previous.month = m.month - 1
