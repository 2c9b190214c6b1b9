WITH s1 AS (
    SELECT skill_id FROM skills WHERE user_rating < 3
), c2 AS (
    SELECT command_id FROM voice_commands WHERE voice_profile = 'guest' AND success_status != 'ok'
), i2 AS (
    SELECT interaction_id FROM interactions WHERE command_id IN (FROM c2)
), u3 AS (
    SELECT user_id FROM users WHERE email IS NULL AND registration_date < DATE '2025-06-01'
), d3 AS (
    SELECT device_id FROM devices WHERE user_id IN (FROM u3)
), c3 AS (
    SELECT command_id FROM voice_commands WHERE user_id IN (FROM u3) AND command_id NOT IN (FROM c2)
), i3 AS (
    SELECT interaction_id FROM interactions
    WHERE (user_id IN (FROM u3) OR command_id IN (FROM c3)) AND interaction_id NOT IN (FROM i2)
), touched (statement_no, table_name, pk, action) AS (
    SELECT 1, 'skills', [skill_id], 'deleted' FROM s1
    UNION ALL SELECT 1, 'interactions', [interaction_id], 'cleared' FROM interactions WHERE skill_id IN (FROM s1)
    UNION ALL SELECT 2, 'voice_commands', [command_id], 'deleted' FROM c2
    UNION ALL SELECT 2, 'interactions', [interaction_id], 'cascaded' FROM i2
    UNION ALL SELECT 3, 'users', [user_id], 'deleted' FROM u3
    UNION ALL SELECT 3, 'devices', [device_id], 'cascaded' FROM d3
    UNION ALL SELECT 3, 'voice_commands', [command_id], 'cascaded' FROM c3
    UNION ALL SELECT 3, 'interactions', [interaction_id], 'cascaded' FROM i3
    UNION ALL SELECT CASE WHEN skill_id IN (FROM s1) THEN 1 WHEN user_id IN (FROM u3) THEN 3 END,
                     'user_skills', [user_id, skill_id], 'cascaded'
    FROM user_skills
    UNION ALL SELECT CASE WHEN command_id IN (FROM c2) THEN 2
                          WHEN command_id IN (FROM c3) OR device_id IN (FROM d3) THEN 3 END,
                     'device_commands', [device_id, command_id], 'cascaded'
    FROM device_commands
    UNION ALL SELECT CASE WHEN skill_id IN (FROM s1) THEN 1 WHEN interaction_id IN (FROM i2) THEN 2
                          WHEN interaction_id IN (FROM i3) THEN 3 END,
                     'skill_usage', [skill_id, interaction_id], 'cascaded'
    FROM skill_usage
)
SELECT statement_no, table_name,
       array_to_string([coalesce(part::TEXT, 'null') FOR part IN pk], ':') AS row_key, action, count(*) AS n
FROM touched
WHERE statement_no IS NOT NULL
GROUP BY statement_no, table_name, pk, action
