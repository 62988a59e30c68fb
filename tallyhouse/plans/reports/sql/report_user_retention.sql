-- The active share of each monthly cohort in each later month.
WITH members AS (
    SELECT id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM forum_users
),
actions AS (
    SELECT user_id, created_at AS time FROM posts
    UNION ALL SELECT user_id, created_at FROM post_comments
    UNION ALL SELECT user_id, voted_at FROM votes
)
SELECT cohort_month, date_diff('month', cohort_month, time::DATE)::INTEGER AS months_since,
       cohort_users, count(DISTINCT id) AS active_users, active_users / cohort_users AS retention
FROM members JOIN actions ON user_id = id
WHERE time >= cohort_month
GROUP BY 1, 2, 3
