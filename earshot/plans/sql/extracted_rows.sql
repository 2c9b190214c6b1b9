-- Rows are nodes and foreign keys are edges, which are followed down and then up to any depth.
WITH RECURSIVE
-- include: loaded_store
, edges (child, parent, cascades) AS MATERIALIZED (
    SELECT 'devices ' || device_id, 'users ' || user_id, true FROM valid_devices
    UNION ALL SELECT 'voice_commands ' || command_id, 'users ' || user_id, true FROM loaded_commands
    UNION ALL SELECT 'interactions ' || interaction_id,
                     unnest(['users ' || user_id, 'voice_commands ' || command_id, 'skills ' || skill_id]),
                     unnest([true, true, false])
    FROM loaded_interactions
    UNION ALL SELECT 'user_skills ' || user_id || ':' || skill_id,
                     unnest(['users ' || user_id, 'skills ' || skill_id]), true
    FROM loaded_user_skills
    UNION ALL SELECT 'device_commands ' || device_id || ':' || command_id,
                     unnest(['devices ' || device_id, 'voice_commands ' || command_id]), true
    FROM loaded_device_commands
    UNION ALL SELECT 'skill_usage ' || skill_id || ':' || interaction_id,
                     unnest(['skills ' || skill_id, 'interactions ' || interaction_id]), true
    FROM loaded_skill_usage
), chosen (node) AS (
    SELECT 'users ' || user_id FROM loaded_users WHERE location IN ('Port Averil', 'Sant Oriel')
), owned (node) AS (
    FROM chosen UNION SELECT child FROM owned JOIN edges ON node = parent WHERE cascades
), extracted (node) AS (
    FROM owned UNION SELECT parent FROM extracted JOIN edges ON node = child WHERE parent IS NOT NULL
)
SELECT split_part(node, ' ', 1) AS table_name, split_part(node, ' ', 2) AS row_key,
       CASE WHEN node IN (FROM chosen) THEN 'chosen' WHEN node IN (FROM owned) THEN 'dependent' ELSE 'cited' END
           AS reason
FROM extracted
