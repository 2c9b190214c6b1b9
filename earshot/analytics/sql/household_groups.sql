WITH RECURSIVE links AS (
    SELECT DISTINCT c.user_id AS a, d.user_id AS b
    FROM device_commands JOIN devices d USING (device_id) JOIN voice_commands c USING (command_id)
    WHERE c.user_id IN (SELECT user_id FROM users) AND d.user_id IN (SELECT user_id FROM users)
), reached (user_id, root) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT b, root
    FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = user_id
    WHERE root < b
)
SELECT user_id, min(root) AS group_id, count(*) OVER (PARTITION BY min(root)) AS group_size
FROM reached
GROUP BY user_id
