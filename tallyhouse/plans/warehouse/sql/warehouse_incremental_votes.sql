-- What the vote calls change in the post-vote fact, per date.
WITH fact AS (
    SELECT v.*, p.community_id, p.flair_id, p.type
    FROM votes v
    JOIN forum_users u ON u.id = v.user_id
    JOIN posts p ON p.id = v.post_id
    JOIN communities s ON s.id = p.community_id
    WHERE v.seq IS NULL
),
accepted AS (
    SELECT * FROM forum_calls
    WHERE (op = 'unvote' OR op = 'vote' AND coalesce(value, 1) IN (-1, 1)) AND seq IS NULL
      AND user_id IN (SELECT id FROM forum_users)
      AND post_id IN (SELECT id FROM posts WHERE community_id IN (SELECT id FROM communities))
),
winners AS (
    SELECT * FROM (
        SELECT * FROM accepted
        QUALIFY row_number() OVER (
            PARTITION BY user_id, post_id, seq ORDER BY called_at DESC, event_id DESC
        ) = 1
    ) c
    WHERE NOT EXISTS (
        SELECT 1 FROM votes v
        WHERE v.user_id = c.user_id AND v.post_id = c.post_id
          AND v.seq IS NOT DISTINCT FROM c.seq AND v.voted_at > c.called_at
    )
),
fates AS (
    SELECT f.voted_at AS time, f.value, if(w.op IS NULL, 'kept', 'removed') AS fate
    FROM fact f LEFT JOIN winners w USING (user_id, post_id)
    UNION ALL SELECT called_at, value, 'added' FROM winners WHERE op = 'vote'
)
SELECT CAST(strftime(time, '%Y%m%d') AS INTEGER) AS date_key,
       count(*) FILTER (fate = 'removed') AS removed,
       count(*) FILTER (fate = 'added') AS added,
       count(*) FILTER (fate <> 'removed') AS votes,
       CAST(coalesce(sum(value) FILTER (fate <> 'removed'), 0) AS BIGINT) AS net_score
FROM fates
GROUP BY ALL
