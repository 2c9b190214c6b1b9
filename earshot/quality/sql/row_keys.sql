-- The primary key of every business row, as text.
SELECT 'users' AS table_name, coalesce(user_id::TEXT, 'null') AS row_key FROM users
UNION ALL SELECT 'skills', coalesce(skill_id::TEXT, 'null') FROM skills
UNION ALL SELECT 'devices', coalesce(device_id::TEXT, 'null') FROM devices
UNION ALL SELECT 'voice_commands', coalesce(command_id::TEXT, 'null') FROM voice_commands
UNION ALL SELECT 'interactions', coalesce(interaction_id::TEXT, 'null') FROM interactions
UNION ALL
SELECT table_name, coalesce(a::TEXT, 'null') || ':' || coalesce(b::TEXT, 'null')
FROM (
    SELECT 'user_skills' AS table_name, user_id AS a, skill_id AS b FROM user_skills
    UNION ALL SELECT 'device_commands', device_id, command_id FROM device_commands
    UNION ALL SELECT 'skill_usage', skill_id, interaction_id FROM skill_usage
)
