-- How nearly each column of the accounts determines each other one.
WITH cells AS (
    UNPIVOT (SELECT DISTINCT account_id AS account, lower(rtrim(COLUMNS(*)::VARCHAR, ' '))
             FROM bank_accounts)
    ON COLUMNS(* EXCLUDE (account)) INTO NAME name VALUE value
),
together AS (
    SELECT a.name AS determinant, b.name AS dependent, a.value, count(*) AS size
    FROM cells a JOIN cells b USING (account) GROUP BY 1, 2, 3, b.value
),
value_groups AS (
    SELECT determinant, dependent, sum(size) AS size, max(size) AS agreeing
    FROM together GROUP BY 1, 2, value
),
names AS (SELECT column_name FROM (DESCRIBE bank_accounts))
SELECT a.column_name AS determinant, b.column_name AS dependent, count(size) AS group_count,
       count(*) FILTER (size > agreeing) AS conflicting_groups,
       coalesce(sum(size - agreeing), 0)::BIGINT AS conflicting_rows,
       conflicting_rows = 0 AS holds, coalesce(max(size), 1) = 1 AS is_key
FROM names a JOIN names b ON a.column_name <> b.column_name
LEFT JOIN value_groups g ON g.determinant = a.column_name AND g.dependent = b.column_name
GROUP BY 1, 2
