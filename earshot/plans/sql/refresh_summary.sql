WITH
-- include: loaded_owners
, valid_skills AS (
    SELECT * FROM skills
    WHERE (length(rtrim(skill_name, ' ')) > 100 OR length(rtrim(skill_category, ' ')) > 50
           OR length(rtrim(developer, ' ')) > 100) IS NOT TRUE
), valid_commands AS (
    SELECT * FROM voice_commands
    WHERE user_id IN (SELECT user_id FROM loaded_users)
      AND (length(rtrim(command_text, ' ')) > 255 OR length(rtrim(success_status, ' ')) > 50
           OR length(rtrim(voice_profile, ' ')) > 50) IS NOT TRUE
), valid_interactions AS (
    SELECT * FROM interactions
    WHERE user_id IN (SELECT user_id FROM loaded_users)
      AND command_id IN (SELECT command_id FROM valid_commands)
      AND (skill_id IS NULL OR skill_id IN (SELECT skill_id FROM valid_skills))
), valid (table_name, rows_valid, rows_loaded) AS (
    SELECT 'users', count(*), (SELECT count(*) FROM loaded_users) FROM valid_users
    UNION ALL SELECT 'skills', count(*), count(*) FROM valid_skills
    UNION ALL SELECT 'devices', count(*), count(*) FROM valid_devices
    UNION ALL SELECT 'voice_commands', count(*), count(DISTINCT command_id) FROM valid_commands
    UNION ALL SELECT 'interactions', count(*), count(DISTINCT interaction_id) FROM valid_interactions
    UNION ALL SELECT 'user_skills', count(*), count(DISTINCT (user_id, skill_id))
    FROM user_skills SEMI JOIN loaded_users USING (user_id) SEMI JOIN valid_skills USING (skill_id)
    UNION ALL SELECT 'device_commands', count(*), count(DISTINCT (device_id, command_id))
    FROM device_commands
    SEMI JOIN valid_devices USING (device_id) SEMI JOIN valid_commands USING (command_id)
    UNION ALL SELECT 'skill_usage', count(*), count(DISTINCT (skill_id, interaction_id))
    FROM skill_usage
    SEMI JOIN valid_skills USING (skill_id) SEMI JOIN valid_interactions USING (interaction_id)
), delivered (table_name, rows_read, next_id) AS (
    SELECT 'users', count(*), greatest(100, max(user_id) + 1) FROM users
    UNION ALL SELECT 'skills', count(*), greatest(400, max(skill_id) + 1) FROM skills
    UNION ALL SELECT 'devices', count(*), greatest(300, max(device_id) + 1) FROM devices
    UNION ALL SELECT 'voice_commands', count(*), greatest(200, max(command_id) + 1)
    FROM voice_commands
    UNION ALL SELECT 'interactions', count(*), greatest(1, max(interaction_id) + 1) FROM interactions
    UNION ALL SELECT 'user_skills', count(*), NULL FROM user_skills
    UNION ALL SELECT 'device_commands', count(*), NULL FROM device_commands
    UNION ALL SELECT 'skill_usage', count(*), NULL FROM skill_usage
)
SELECT table_name, rows_read, rows_read - rows_valid AS rows_invalid,
       rows_valid - rows_loaded AS rows_duplicate, rows_loaded, next_id
FROM delivered JOIN valid USING (table_name)
UNION ALL
SELECT unnest(['user_audit_log', 'device_usage_audit']), 0, 0, 0, 0, 1
