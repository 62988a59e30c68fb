-- The calendar of 2025, widened to all dates in use.
WITH used AS (
    SELECT created_at AS time FROM posts
    UNION ALL SELECT created_at FROM post_comments
    UNION ALL SELECT voted_at FROM votes
    UNION ALL VALUES (TIMESTAMP '2025-01-01'), (TIMESTAMP '2025-12-31')
),
days AS (
    SELECT unnest(generate_series(min(time)::DATE, max(time)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM used
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date_value,
       year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day
FROM days
