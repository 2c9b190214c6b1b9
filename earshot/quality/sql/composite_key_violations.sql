SELECT table_name, table_name || '_pkey' AS constraint_name, row_key, count(*) AS n
FROM (
-- include: row_keys
)
WHERE row_key LIKE '%:%'
GROUP BY table_name, row_key
HAVING count(*) > 1 OR row_key LIKE '%null%'
