-- One row for each value of a column with a length limit.
SELECT table_name, col, id, coalesce(length(rtrim(value, ' ')) > max_length, false) AS too_long
FROM (
    SELECT 'users', 'name', user_id, name, 100 FROM users
    UNION ALL SELECT 'users', 'email', user_id, email, 100 FROM users
    UNION ALL SELECT 'users', 'device_type', user_id, device_type, 50 FROM users
    UNION ALL SELECT 'users', 'location', user_id, location, 100 FROM users
    UNION ALL SELECT 'devices', 'device_name', device_id, device_name, 100 FROM devices
    UNION ALL SELECT 'devices', 'device_model', device_id, device_model, 50 FROM devices
    UNION ALL SELECT 'voice_commands', 'command_text', command_id, command_text, 255
    FROM voice_commands
    UNION ALL SELECT 'voice_commands', 'success_status', command_id, success_status, 50
    FROM voice_commands
    UNION ALL SELECT 'voice_commands', 'voice_profile', command_id, voice_profile, 50
    FROM voice_commands
    UNION ALL SELECT 'skills', 'skill_name', skill_id, skill_name, 100 FROM skills
    UNION ALL SELECT 'skills', 'skill_category', skill_id, skill_category, 50 FROM skills
    UNION ALL SELECT 'skills', 'developer', skill_id, developer, 100 FROM skills
) AS texts (table_name, col, id, value, max_length)
