WITH owned AS (
    SELECT user_id, list(device_id ORDER BY device_id) AS ids FROM devices GROUP BY ALL
), enabled AS (
    SELECT user_id, list_sort(list_distinct(list(skill_id))) AS ids FROM user_skills GROUP BY ALL
), spoken AS (
    SELECT user_id, list(command_id ORDER BY command_ts DESC, command_id DESC)[:20] AS ids
    FROM (SELECT DISTINCT * FROM voice_commands WHERE command_ts IS NOT NULL)
    GROUP BY ALL
)
SELECT user_id, name, location, coalesce(owned.ids, []) AS device_ids,
       coalesce(enabled.ids, []) AS skill_ids, coalesce(spoken.ids, []) AS recent_command_ids
FROM users
LEFT JOIN owned USING (user_id) LEFT JOIN enabled USING (user_id) LEFT JOIN spoken USING (user_id)
