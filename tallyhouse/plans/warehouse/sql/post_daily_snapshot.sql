-- Each post's activity per day, with running totals.
WITH events AS (
    SELECT id AS post_id, created_at AS time, 'post' AS kind, NULL AS value FROM posts
    UNION ALL SELECT post_id, created_at, 'comment', NULL FROM post_comments
    UNION ALL SELECT post_id, voted_at, 'vote', value FROM votes WHERE seq IS NULL
),
days AS (
    SELECT post_id, CAST(strftime(time, '%Y%m%d') AS INTEGER) AS date_key,
           count(*) FILTER (kind = 'comment') AS comment_count,
           count(*) FILTER (kind = 'vote') AS vote_count,
           CAST(coalesce(sum(value), 0) AS BIGINT) AS day_score
    FROM events
    WHERE time IS NOT NULL AND post_id IN (SELECT id FROM posts)
    GROUP BY ALL
)
SELECT *, CAST(sum(comment_count) OVER so_far AS BIGINT) AS running_comments,
       CAST(sum(day_score) OVER so_far AS BIGINT) AS running_score
FROM days
WINDOW so_far AS (PARTITION BY post_id ORDER BY date_key)
