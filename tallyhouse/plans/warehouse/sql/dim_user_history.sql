-- Each version of every user's name and status.
WITH steps AS (
    SELECT id AS user_id, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id, username, status
    FROM forum_users
    UNION
    SELECT user_id, changed_at, change_id, username, status FROM user_changes
    WHERE user_id IN (SELECT id FROM forum_users)
),
instants AS (
    SELECT user_id, changed_at AS valid_from,
           last_value(s.username IGNORE NULLS) OVER so_far AS username,
           last_value(s.status IGNORE NULLS) OVER so_far AS status
    FROM steps s
    WINDOW so_far AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
),
versions AS (
    SELECT * FROM instants
    WINDOW own AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
    QUALIFY valid_from IS NULL OR username IS DISTINCT FROM lag(username) OVER own
         OR status IS DISTINCT FROM lag(status) OVER own
),
history AS (
    SELECT row_number() OVER (ORDER BY valid_from NULLS FIRST, user_id) AS user_key, user_id,
           CAST(row_number() OVER own AS INTEGER) AS version, username, status, valid_from,
           lead(valid_from) OVER own AS valid_to, valid_to IS NULL AS is_current
    FROM versions
    WINDOW own AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
)
SELECT * FROM history
