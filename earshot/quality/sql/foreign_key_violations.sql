SELECT table_name, fk AS constraint_name, row_key, count(*) AS n
FROM (
-- include: references
)
WHERE id IS NOT NULL AND NOT parent_exists
GROUP BY ALL
