-- One row for each foreign-key value, null or not, with whether its parent exists.
WITH refs (table_name, fk, col, parent, id, pk) AS (
    SELECT 'devices', 'fk_user_device', 'user_id', 'users', user_id, [device_id] FROM devices
    UNION ALL SELECT 'voice_commands', 'fk_user', 'user_id', 'users', user_id, [command_id]
    FROM voice_commands
    UNION ALL SELECT 'interactions', 'fk_user_interaction', 'user_id', 'users', user_id,
                     [interaction_id] FROM interactions
    UNION ALL SELECT 'interactions', 'fk_command', 'command_id', 'voice_commands', command_id,
                     [interaction_id] FROM interactions
    UNION ALL SELECT 'interactions', 'fk_skill', 'skill_id', 'skills', skill_id,
                     [interaction_id] FROM interactions
    UNION ALL SELECT 'user_skills', 'fk_user_skill', 'user_id', 'users', user_id,
                     [user_id, skill_id] FROM user_skills
    UNION ALL SELECT 'user_skills', 'fk_skill_user', 'skill_id', 'skills', skill_id,
                     [user_id, skill_id] FROM user_skills
    UNION ALL SELECT 'device_commands', 'fk_device', 'device_id', 'devices', device_id,
                     [device_id, command_id] FROM device_commands
    UNION ALL SELECT 'device_commands', 'fk_command_device', 'command_id', 'voice_commands',
                     command_id, [device_id, command_id] FROM device_commands
    UNION ALL SELECT 'skill_usage', 'fk_skill_usage', 'skill_id', 'skills', skill_id,
                     [skill_id, interaction_id] FROM skill_usage
    UNION ALL SELECT 'skill_usage', 'fk_interaction_skill', 'interaction_id', 'interactions',
                     interaction_id, [skill_id, interaction_id] FROM skill_usage
), parents AS (
-- include: row_keys
)
SELECT table_name, fk, col, parent, id,
       array_to_string([coalesce(part::TEXT, 'null') FOR part IN pk], ':') AS row_key,
       EXISTS (
           SELECT 1 FROM parents p WHERE p.table_name = refs.parent AND p.row_key = refs.id::TEXT
       ) AS parent_exists
FROM refs
