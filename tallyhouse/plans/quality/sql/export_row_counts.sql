-- The number of rows in each table.
SELECT (SELECT count(*) FROM forum_users) AS forum_users,
       (SELECT count(*) FROM communities) AS communities,
       (SELECT count(*) FROM flairs) AS flairs,
       (SELECT count(*) FROM posts) AS posts,
       (SELECT count(*) FROM post_comments) AS post_comments,
       (SELECT count(*) FROM subscriptions) AS subscriptions,
       (SELECT count(*) FROM votes WHERE seq IS NULL) AS post_votes,
       (SELECT count(*) FROM votes WHERE seq IS NOT NULL) AS comment_votes,
       (SELECT count(*) FROM forum_calls) AS forum_calls,
       (SELECT count(*) FROM bank_cards) AS bank_cards,
       (SELECT count(*) FROM bank_accounts) AS bank_accounts,
       (SELECT count(*) FROM bank_transactions) AS bank_transactions,
       (SELECT count(*) FROM exchange_rates) AS exchange_rates
