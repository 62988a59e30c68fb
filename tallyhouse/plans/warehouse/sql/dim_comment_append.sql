-- The comment dimension after a first load and one append.
WITH loads AS (
    SELECT *, CASE WHEN created_at < TIMESTAMP '2025-12-01' THEN 1 ELSE 2 END AS load_no
    FROM post_comments
)
SELECT row_number() OVER (ORDER BY load_no, post_id, seq) AS comment_key, post_id, seq, user_id,
       CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS created_date_key, load_no
FROM loads
