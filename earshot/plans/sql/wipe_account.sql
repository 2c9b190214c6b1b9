WITH steps AS (
    SELECT unnest(range(1, 9))::INT AS step_no,
           unnest(['devices', 'device_commands', 'interactions', 'skills', 'skill_usage', 'users',
                   'user_skills', 'voice_commands']) AS wiped_table
), fates (table_name, removed_at) AS (
    SELECT 'devices', 1 FROM devices
    UNION ALL SELECT 'device_commands', if(device_id IN (SELECT device_id FROM devices), 1, 2)
    FROM device_commands
    UNION ALL SELECT 'interactions', 3 FROM interactions
    UNION ALL SELECT 'skills', 4 FROM skills
    UNION ALL SELECT 'skill_usage',
        CASE WHEN interaction_id IN (SELECT interaction_id FROM interactions) THEN 3
             WHEN skill_id IN (SELECT skill_id FROM skills) THEN 4 ELSE 5 END
    FROM skill_usage
    UNION ALL SELECT 'users', 6 FROM users
    UNION ALL SELECT 'user_skills',
        CASE WHEN skill_id IN (SELECT skill_id FROM skills) THEN 4
             WHEN user_id IN (SELECT user_id FROM users) THEN 6 ELSE 7 END
    FROM user_skills
    UNION ALL SELECT 'voice_commands', if(user_id IN (SELECT user_id FROM users), 6, 8)
    FROM voice_commands
), grid AS (
    SELECT *, unnest((SELECT list(wiped_table) FROM steps)) AS table_name FROM steps
)
SELECT step_no, wiped_table, table_name, count(*) FILTER (removed_at = step_no) AS rows_removed,
       count(*) FILTER (removed_at > step_no) AS rows_left
FROM grid LEFT JOIN fates USING (table_name)
GROUP BY ALL
