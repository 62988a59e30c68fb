-- Every comment's score and votes after the vote calls.
WITH accepted AS (
    SELECT * FROM forum_calls SEMI JOIN post_comments USING (post_id, seq)
    WHERE (op = 'unvote' OR op = 'vote' AND coalesce(value, 1) IN (-1, 1))
      AND user_id IN (SELECT id FROM forum_users)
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
),
named AS (SELECT DISTINCT post_id, seq, true AS called FROM accepted)
SELECT post_id, seq, called IS NOT NULL AS touched,
       if(called, coalesce(sum(m.value), 0), c.score)::BIGINT AS score,
       count(m.user_id) AS vote_count
FROM post_comments c
LEFT JOIN named USING (post_id, seq)
LEFT JOIN merged m USING (post_id, seq)
GROUP BY post_id, seq, called, c.score
