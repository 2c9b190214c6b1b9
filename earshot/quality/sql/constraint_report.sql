WITH row_keys AS (
-- include: row_keys
), foreign_keys AS (
-- include: references
), texts AS (
-- include: limited_texts
), checks (table_name, constraint_name, bad) AS (
    SELECT table_name, table_name || '_pkey',
           row_key LIKE '%null%' OR count(*) OVER (PARTITION BY table_name, row_key) > 1
    FROM row_keys
    UNION ALL
    SELECT 'users', 'users_email_key', count(email) OVER (PARTITION BY email) > 1 FROM users
    UNION ALL
    SELECT table_name, col || '_not_null', id IS NULL FROM foreign_keys WHERE fk <> 'fk_skill'
    UNION ALL
    SELECT table_name, fk, id IS NOT NULL AND NOT parent_exists FROM foreign_keys
    UNION ALL
    SELECT table_name, col || '_length', too_long FROM texts
)
SELECT table_name, constraint_name, count(*) AS rows_checked,
       count(*) FILTER (bad) AS bad_rows, NOT bool_or(bad) AS passed
FROM checks
GROUP BY ALL
