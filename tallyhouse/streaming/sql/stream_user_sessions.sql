-- Each user's calls in visits, which a pause of over 30 minutes ends.
WITH calls AS (
    SELECT DISTINCT * FROM forum_calls WHERE user_id IS NOT NULL AND op <> 'delete_user'
),
marked AS (
    SELECT *, called_at - lag(called_at) OVER (PARTITION BY user_id ORDER BY called_at, event_id)
                  > INTERVAL 30 MINUTE AS after_pause
    FROM calls
),
numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY user_id ORDER BY called_at) AS visit
    FROM marked
)
SELECT user_id, min(called_at) AS session_start, max(called_at) AS session_end,
       count(*) AS calls, count(*) FILTER (op = 'vote') AS vote_calls
FROM numbered
GROUP BY user_id, visit
