SELECT table_name, col || '_not_null' AS constraint_name, row_key, count(*) AS n
FROM (
-- include: references
)
WHERE id IS NULL AND fk <> 'fk_skill'
GROUP BY ALL
