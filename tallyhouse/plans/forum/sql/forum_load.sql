-- The forum's rows per table and outcome of the checks.
WITH user_domains AS (
    SELECT *, (length(rtrim(username, ' ')) > 50 OR length(rtrim(email, ' ')) > 100
        OR length(rtrim(password_hash, ' ')) > 128 OR length(rtrim(status, ' ')) > 20) IS TRUE AS bad
    FROM forum_users
),
checked_users AS (
    SELECT id, CASE WHEN bad THEN 'bad_domain'
        WHEN id > min(id) OVER (PARTITION BY bad, lower(rtrim(username, ' '))) THEN 'duplicate'
        ELSE 'loaded' END AS outcome
    FROM user_domains
),
community_domains AS (
    SELECT *, (length(rtrim(name, ' ')) > 50 OR length(rtrim(description, ' ')) > 255) IS TRUE AS bad
    FROM communities
),
checked_communities AS (
    SELECT id, CASE WHEN bad THEN 'bad_domain'
        WHEN id > min(id) OVER (PARTITION BY bad, lower(rtrim(name, ' '))) THEN 'duplicate'
        ELSE 'loaded' END AS outcome
    FROM community_domains
),
good_users AS (SELECT id FROM checked_users WHERE outcome = 'loaded'),
good_communities AS (SELECT id FROM checked_communities WHERE outcome = 'loaded'),
checked_flairs AS (
    SELECT id, CASE WHEN length(rtrim(text, ' ')) > 50 OR length(rtrim(color, ' ')) > 20 THEN 'bad_domain'
        WHEN community_id NOT IN (FROM good_communities) THEN 'orphan'
        ELSE 'loaded' END AS outcome
    FROM flairs
),
good_flairs AS (SELECT id FROM checked_flairs WHERE outcome = 'loaded'),
checked_posts AS (
    SELECT id, CASE WHEN length(rtrim(title, ' ')) > 255 OR length(rtrim(type, ' ')) > 20 THEN 'bad_domain'
        WHEN user_id NOT IN (FROM good_users) OR community_id NOT IN (FROM good_communities)
            OR flair_id IS NOT NULL AND flair_id NOT IN (FROM good_flairs) THEN 'orphan'
        ELSE 'loaded' END AS outcome
    FROM posts
),
good_posts AS (SELECT id FROM checked_posts WHERE outcome = 'loaded'),
checked_comments AS (
    SELECT post_id, seq,
        if(user_id IN (FROM good_users) AND post_id IN (FROM good_posts), 'loaded', 'orphan') AS outcome
    FROM post_comments
),
outcomes AS (
    SELECT 'forum_users' AS table_name, outcome FROM checked_users
    UNION ALL SELECT 'communities', outcome FROM checked_communities
    UNION ALL SELECT 'flairs', outcome FROM checked_flairs
    UNION ALL SELECT 'posts', outcome FROM checked_posts
    UNION ALL SELECT 'post_comments', outcome FROM checked_comments
    UNION ALL
    SELECT 'subscriptions',
        if(user_id IN (FROM good_users) AND community_id IN (FROM good_communities), 'loaded', 'orphan')
    FROM subscriptions
    UNION ALL
    SELECT if(v.seq IS NULL, 'post_votes', 'comment_votes'),
        CASE WHEN value NOT IN (-1, 1) THEN 'bad_domain'
            WHEN user_id IN (FROM good_users) AND v.post_id IN (FROM good_posts)
                AND (v.seq IS NULL OR c.outcome = 'loaded') THEN 'loaded'
            ELSE 'orphan' END
    FROM votes v LEFT JOIN checked_comments c ON c.post_id = v.post_id AND c.seq = v.seq
)
SELECT table_name, count(outcome) AS read_rows,
       count(*) FILTER (outcome = 'loaded') AS loaded_rows,
       count(*) FILTER (outcome = 'bad_domain') AS bad_domain_rows,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_rows,
       count(*) FILTER (outcome = 'orphan') AS orphan_rows
FROM (VALUES ('forum_users'), ('communities'), ('flairs'), ('posts'), ('post_comments'),
             ('subscriptions'), ('post_votes'), ('comment_votes')) names(table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY table_name
