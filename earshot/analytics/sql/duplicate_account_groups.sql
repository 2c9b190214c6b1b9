WITH RECURSIVE cleaned AS (
    SELECT user_id, registration_date,
           nullif(translate(trim(COLUMNS(['email', 'name', 'location']), ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM users
), matches AS (
    SELECT x.user_id AS a, y.user_id AS b FROM cleaned x JOIN cleaned y USING (email)
    UNION
    SELECT x.user_id, y.user_id
    FROM cleaned x JOIN cleaned y USING (name, location, registration_date)
), reached (user_id, root) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT b, root FROM reached JOIN matches ON a = user_id WHERE root < b
)
SELECT user_id, min(root) AS keep_user_id, count(*) OVER (PARTITION BY min(root)) AS group_size
FROM reached
GROUP BY user_id
QUALIFY group_size > 1
