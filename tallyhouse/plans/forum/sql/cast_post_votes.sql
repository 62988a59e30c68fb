-- Every post's score and votes after the vote calls.
WITH accepted AS (
    SELECT * FROM forum_calls
    WHERE (op = 'unvote' OR op = 'vote' AND coalesce(value, 1) IN (-1, 1)) AND seq IS NULL
      AND user_id IN (SELECT id FROM forum_users) AND post_id IN (SELECT id FROM posts)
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
merged AS (
    SELECT user_id, post_id, seq, value, called_at AS voted_at FROM winners WHERE op = 'vote'
    UNION ALL
    SELECT user_id, post_id, seq, value, voted_at
    FROM votes v
    ANTI JOIN winners c
        ON v.user_id = c.user_id AND v.post_id = c.post_id AND v.seq IS NOT DISTINCT FROM c.seq
)
SELECT p.id AS post_id, p.id IN (SELECT post_id FROM accepted) AS touched,
       if(p.id IN (SELECT post_id FROM accepted), coalesce(sum(m.value), 0), p.score)::BIGINT AS score,
       count(m.user_id) AS vote_count
FROM posts p
LEFT JOIN merged m ON m.post_id = p.id AND m.seq IS NULL
GROUP BY p.id, p.score
