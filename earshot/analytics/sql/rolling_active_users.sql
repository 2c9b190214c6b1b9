WITH active AS (
    SELECT user_id, day, day = min(day) OVER (PARTITION BY user_id) AS is_first
    FROM (SELECT DISTINCT user_id, command_ts::DATE AS day FROM voice_commands)
    WHERE user_id IS NOT NULL AND day IS NOT NULL
)
SELECT d.day, count(*) FILTER (a.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       count(*) FILTER (a.day = d.day AND is_first) AS new_users
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY ALL
