-- The mean stored post score of each community.
SELECT s.id AS community_id, avg(p.score) AS avg_score
FROM communities s LEFT JOIN posts p ON p.community_id = s.id
GROUP BY s.id
