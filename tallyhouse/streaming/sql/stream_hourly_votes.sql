-- Vote calls per community and hour.
SELECT p.community_id, date_trunc('hour', called_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (op = 'vote' AND value = 1) AS upvotes,
       count(*) FILTER (op = 'vote' AND value = -1) AS downvotes,
       count(*) FILTER (op = 'unvote') AS withdrawals
FROM (SELECT DISTINCT * FROM forum_calls WHERE op IN ('vote', 'unvote')) c
JOIN posts p ON p.id = c.post_id
GROUP BY ALL
