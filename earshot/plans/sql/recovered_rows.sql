-- With all texts cut, a row fits once it has its values and parents. Of each key, one such row is stored.
WITH
-- include: loaded_store
, stored_users AS (
    SELECT user_id FROM users
    QUALIFY email IS NULL OR 1 = row_number() OVER (
        PARTITION BY left(email, 100) ORDER BY user_id NOT IN (SELECT user_id FROM loaded_users), user_id
    )
), stored_commands AS (
    SELECT command_id FROM voice_commands SEMI JOIN stored_users USING (user_id)
), judged_interactions AS (
    SELECT *, user_id IN (FROM stored_users) AND command_id IN (FROM stored_commands)
              AND (skill_id IS NULL OR skill_id IN (SELECT skill_id FROM skills)) AS has_parents
    FROM interactions
), delivered (table_name, pk, required, has_parents, loaded) AS (
    SELECT 'users', [user_id], [], true, user_id IN (SELECT user_id FROM loaded_users) FROM users
    UNION ALL SELECT 'skills', [skill_id], [], true, skill_id IN (FROM loaded_skills) FROM skills
    UNION ALL SELECT 'devices', [device_id], [user_id], user_id IN (FROM stored_users),
                     device_id IN (SELECT device_id FROM valid_devices)
    FROM devices
    UNION ALL SELECT 'voice_commands', [command_id], [user_id], user_id IN (FROM stored_users),
                     command_id IN (SELECT command_id FROM loaded_commands)
    FROM voice_commands
    UNION ALL SELECT 'interactions', [interaction_id], [user_id, command_id], has_parents,
                     interaction_id IN (SELECT interaction_id FROM loaded_interactions)
    FROM judged_interactions
    UNION ALL SELECT 'user_skills', [user_id, skill_id] AS pair, pair,
                     user_id IN (FROM stored_users) AND skill_id IN (SELECT skill_id FROM skills),
                     pair IN (SELECT [user_id, skill_id] FROM loaded_user_skills)
    FROM user_skills
    UNION ALL SELECT 'device_commands', [device_id, command_id] AS pair, pair,
                     device_id IN (SELECT device_id FROM devices SEMI JOIN stored_users USING (user_id))
                     AND command_id IN (FROM stored_commands),
                     pair IN (SELECT [device_id, command_id] FROM loaded_device_commands)
    FROM device_commands
    UNION ALL SELECT 'skill_usage', [skill_id, interaction_id] AS pair, pair,
                     skill_id IN (SELECT skill_id FROM skills)
                     AND interaction_id IN (SELECT interaction_id FROM judged_interactions WHERE has_parents),
                     pair IN (SELECT [skill_id, interaction_id] FROM loaded_skill_usage)
    FROM skill_usage
), outcomes AS (
    SELECT table_name, pk, CASE
        WHEN list_count(required) < len(required) THEN 'missing_value'
        WHEN NOT has_parents THEN 'no_parent'
        WHEN table_name = 'users' AND pk[1] NOT IN (FROM stored_users) THEN 'duplicate'
        WHEN row_number() OVER (PARTITION BY table_name, pk) > 1 THEN 'duplicate'
        WHEN NOT loaded THEN 'recovered'
    END AS outcome
    FROM delivered
)
SELECT table_name, array_to_string([coalesce(part::TEXT, 'null') FOR part IN pk], ':') AS row_key, outcome,
       count(*) AS n
FROM outcomes
WHERE outcome IS NOT NULL
GROUP BY table_name, pk, outcome
