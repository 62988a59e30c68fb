-- Each community's gains, losses and subscribers after the subscription calls.
WITH deciding AS (
    SELECT user_id, community_id, op FROM forum_calls
    WHERE op IN ('subscribe', 'unsubscribe')
      AND user_id IN (SELECT id FROM forum_users) AND community_id IN (SELECT id FROM communities)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, community_id ORDER BY called_at DESC, event_id DESC
    ) = 1
),
earlier AS (SELECT user_id, community_id FROM subscriptions),
later AS (
    (FROM earlier UNION SELECT user_id, community_id FROM deciding)
    EXCEPT SELECT user_id, community_id FROM deciding WHERE op = 'unsubscribe'
)
SELECT id AS community_id,
       (SELECT count(*) FROM (FROM later EXCEPT FROM earlier) x WHERE x.community_id = id) AS joined,
       (SELECT count(*) FROM (FROM earlier EXCEPT FROM later) x WHERE x.community_id = id) AS departed,
       (SELECT count(*) FROM later x WHERE x.community_id = id) AS subscribers_count
FROM communities
