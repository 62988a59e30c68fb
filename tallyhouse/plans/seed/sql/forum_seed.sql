-- The counts and totals of a sample forum, which follow from its number of users.
WITH sizes AS (SELECT greatest(count(*), 4) AS u, 40 * u // 3 AS v FROM forum_users)
SELECT u AS users, 8::BIGINT AS communities, 16::BIGINT AS flairs, 4 * u AS posts, 8 * u AS comments,
       10 * u // 3 AS subscriptions, v AS post_votes, 10 * u AS comment_votes,
       u // 20 AS suspended_users, v - 2 * (v // 3) AS post_score_sum,
       0::BIGINT AS comment_score_sum
FROM sizes
