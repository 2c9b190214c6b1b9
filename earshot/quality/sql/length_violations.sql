SELECT table_name, col || '_length' AS constraint_name, id::TEXT AS row_key, count(*) AS n
FROM (
-- include: limited_texts
)
WHERE too_long
GROUP BY ALL
