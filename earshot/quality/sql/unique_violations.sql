SELECT 'users' AS table_name, 'users_email_key' AS constraint_name, email AS row_key, count(*) AS n
FROM users
WHERE email IS NOT NULL
GROUP BY email
HAVING count(*) > 1
