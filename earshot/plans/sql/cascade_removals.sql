WITH asked AS (
    SELECT * FROM admin_requests WHERE kind = 'delete'
), u AS (
    SELECT user_id FROM users WHERE user_id IN (SELECT user_id FROM asked)
), s AS (
    SELECT skill_id FROM skills WHERE skill_id IN (SELECT skill_id FROM asked)
), d AS (
    SELECT device_id FROM devices
    WHERE device_id IN (SELECT device_id FROM asked) OR user_id IN (FROM u)
), c AS (
    SELECT command_id FROM voice_commands
    WHERE command_id IN (SELECT command_id FROM asked) OR user_id IN (FROM u)
), i AS (
    SELECT interaction_id FROM interactions
    WHERE interaction_id IN (SELECT interaction_id FROM asked)
       OR user_id IN (FROM u) OR command_id IN (FROM c)
), removed (table_name, pk) AS (
    SELECT 'users', [user_id] FROM u
    UNION ALL SELECT 'skills', [skill_id] FROM s
    UNION ALL SELECT 'devices', [device_id] FROM d
    UNION ALL SELECT 'voice_commands', [command_id] FROM c
    UNION ALL SELECT 'interactions', [interaction_id] FROM i
    UNION ALL SELECT 'user_skills', [user_id, skill_id] FROM user_skills
    WHERE user_id IN (FROM u) OR skill_id IN (FROM s)
    UNION ALL SELECT 'device_commands', [device_id, command_id] FROM device_commands
    WHERE device_id IN (FROM d) OR command_id IN (FROM c)
    UNION ALL SELECT 'skill_usage', [skill_id, interaction_id] FROM skill_usage
    WHERE skill_id IN (FROM s) OR interaction_id IN (FROM i)
)
SELECT table_name, array_to_string([coalesce(part::TEXT, 'null') FOR part IN pk], ':') AS row_key,
       count(*) AS n
FROM removed
GROUP BY table_name, pk
