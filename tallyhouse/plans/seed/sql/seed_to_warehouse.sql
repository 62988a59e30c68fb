-- The audit of a sample forum's warehouse, which follows from its number of users.
WITH sizes AS (SELECT greatest(count(*), 4) AS u, 40 * u // 3 AS v FROM forum_users)
SELECT 365::BIGINT AS date_rows, u AS user_rows, 8::BIGINT AS sub_rows, 16::BIGINT AS flair_rows,
       4 * u AS post_rows, 8 * u AS comment_rows, v AS post_vote_rows, 10 * u AS comment_vote_rows,
       4 * u AS post_daily_rows, v - 2 * (v // 3) AS vote_value_sum,
       v - 2 * (v // 3) AS post_score_sum, 8 * u AS first_day_comments, v AS first_day_votes
FROM sizes
