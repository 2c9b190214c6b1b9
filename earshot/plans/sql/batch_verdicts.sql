WITH
-- include: value_rows
, rules (table_name, pk, required, cited) AS (VALUES
    ('users', ['user_id'], [], []),
    ('skills', ['skill_id'], [], []),
    ('devices', ['device_id'], ['user_id'], ['user_id']),
    ('voice_commands', ['command_id'], ['user_id'], ['user_id']),
    ('interactions', ['interaction_id'], ['user_id', 'command_id'],
     ['user_id', 'command_id', 'skill_id']),
    ('user_skills', ['user_id', 'skill_id'], ['user_id', 'skill_id'], ['user_id', 'skill_id']),
    ('device_commands', ['device_id', 'command_id'], ['device_id', 'command_id'],
     ['device_id', 'command_id']),
    ('skill_usage', ['skill_id', 'interaction_id'], ['skill_id', 'interaction_id'],
     ['skill_id', 'interaction_id']),
    ('user_audit_log', ['audit_id'], ['user_id'], []),
    ('device_usage_audit', ['audit_id'], ['device_id'], [])
), held (table_name, key_column, ids) AS (
    SELECT 'users', 'user_id', [user_id] FROM users
    UNION SELECT 'skills', 'skill_id', [skill_id] FROM skills
    UNION SELECT 'devices', 'device_id', [device_id] FROM devices
    UNION SELECT 'voice_commands', 'command_id', [command_id] FROM voice_commands
    UNION SELECT 'interactions', 'interaction_id', [interaction_id] FROM interactions
    UNION SELECT 'user_skills', NULL, [user_id, skill_id] FROM user_skills
    UNION SELECT 'device_commands', NULL, [device_id, command_id] FROM device_commands
    UNION SELECT 'skill_usage', NULL, [skill_id, interaction_id] FROM skill_usage
), usable_rows AS MATERIALIZED (
    SELECT *, [given[name]::BIGINT FOR name IN pk] AS ids,
           if(length(rtrim(given['email'], ' ')) > 100, given['email'], left(given['email'], 100))
               AS email
    FROM value_rows JOIN rules USING (table_name)
    WHERE usable
), bad AS (
    SELECT row_id FROM value_rows WHERE NOT usable
    UNION SELECT row_id FROM cells WHERE length(rtrim(literal, ' ')) > max_length
    UNION SELECT row_id FROM usable_rows WHERE NOT list_has_all(column_names, required)
    UNION SELECT row_id FROM cells JOIN rules USING (table_name)
    WHERE literal IS NULL AND list_contains(pk || required, col)
    UNION SELECT row_id FROM cells JOIN rules USING (table_name)
    ANTI JOIN held ON key_column = col AND ids[1] = try_cast(bare AS BIGINT)
    WHERE literal IS NOT NULL AND list_contains(cited, col)
    UNION SELECT row_id FROM usable_rows SEMI JOIN held USING (table_name, ids)
    UNION SELECT row_id FROM usable_rows
    WHERE email IN (SELECT left(email, 100) FROM users WHERE length(rtrim(email, ' ')) <= 100)
    UNION SELECT row_id FROM usable_rows
    QUALIFY ids[1] IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY table_name, ids)
         OR email IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY email)
)
SELECT batch_id, count(*) AS n_rows, count(bad.row_id) AS bad_rows,
       min(bad.row_id) AS first_bad_row_id, count(bad.row_id) = 0 AS accepted
FROM insert_rows r LEFT JOIN bad ON bad.row_id = r.row_id
GROUP BY batch_id
