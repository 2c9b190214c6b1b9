-- Common table expressions for the keys of all rows that a full refresh loads.
-- include: loaded_owners
, loaded_skills AS (
    SELECT skill_id FROM skills
    WHERE (length(rtrim(skill_name, ' ')) > 100 OR length(rtrim(skill_category, ' ')) > 50
           OR length(rtrim(developer, ' ')) > 100) IS NOT TRUE
), loaded_commands AS (
    SELECT DISTINCT command_id, user_id FROM voice_commands SEMI JOIN loaded_users USING (user_id)
    WHERE (length(rtrim(command_text, ' ')) > 255 OR length(rtrim(success_status, ' ')) > 50
           OR length(rtrim(voice_profile, ' ')) > 50) IS NOT TRUE
), loaded_interactions AS (
    SELECT DISTINCT interaction_id, user_id, command_id, skill_id
    FROM interactions SEMI JOIN loaded_users USING (user_id) SEMI JOIN loaded_commands USING (command_id)
    WHERE skill_id IS NULL OR skill_id IN (FROM loaded_skills)
), loaded_user_skills AS (
    SELECT DISTINCT user_id, skill_id
    FROM user_skills SEMI JOIN loaded_users USING (user_id) SEMI JOIN loaded_skills USING (skill_id)
), loaded_device_commands AS (
    SELECT DISTINCT device_id, command_id
    FROM device_commands SEMI JOIN valid_devices USING (device_id) SEMI JOIN loaded_commands USING (command_id)
), loaded_skill_usage AS (
    SELECT DISTINCT skill_id, interaction_id
    FROM skill_usage SEMI JOIN loaded_skills USING (skill_id) SEMI JOIN loaded_interactions USING (interaction_id)
)
