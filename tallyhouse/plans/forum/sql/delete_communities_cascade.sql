-- The outcome of each delete_community request, and the rows that it removes.
WITH flairs_left AS (
    SELECT * FROM flairs f
    WHERE NOT EXISTS (SELECT 1 FROM forum_calls WHERE op = 'delete_flair' AND flair_id = f.id)
),
requests AS (
    SELECT DISTINCT community_id,
           CASE WHEN community_id NOT IN (SELECT id FROM communities) THEN 'unknown'
                WHEN community_id IN (SELECT community_id FROM flairs_left) THEN 'blocked'
                ELSE 'deleted' END AS outcome
    FROM forum_calls
    WHERE op = 'delete_community' AND community_id IS NOT NULL
),
belongings AS (
    SELECT community_id, 'blocked' AS outcome, 'flair' AS kind FROM flairs_left
    UNION ALL SELECT community_id, 'deleted', 'subscription' FROM subscriptions
    UNION ALL SELECT community_id, 'deleted', 'post' FROM posts
    UNION ALL SELECT community_id, 'deleted', 'comment' FROM posts JOIN post_comments ON post_id = id
    UNION ALL
    SELECT community_id, 'deleted', if(seq IS NULL, 'post_vote', 'comment_vote')
    FROM posts JOIN votes ON post_id = id
)
SELECT community_id, outcome,
       count(*) FILTER (kind = 'flair') AS blocking_flairs,
       count(*) FILTER (kind = 'subscription') AS deleted_subscriptions,
       count(*) FILTER (kind = 'post') AS deleted_posts,
       count(*) FILTER (kind = 'comment') AS deleted_comments,
       count(*) FILTER (kind = 'post_vote') AS deleted_post_votes,
       count(*) FILTER (kind = 'comment_vote') AS deleted_comment_votes
FROM requests LEFT JOIN belongings USING (community_id, outcome)
GROUP BY community_id, outcome
