WITH
-- include: value_rows
SELECT row_id, table_name,
       first_id - 1 + row_number() OVER (PARTITION BY table_name ORDER BY row_id) AS new_id
FROM value_rows
JOIN (VALUES
    ('users', 'user_id', 100), ('voice_commands', 'command_id', 200), ('devices', 'device_id', 300),
    ('skills', 'skill_id', 400), ('interactions', 'interaction_id', 1),
    ('user_audit_log', 'audit_id', 1), ('device_usage_audit', 'audit_id', 1)
) AS counters (table_name, key_column, first_id) USING (table_name)
WHERE well_formed AND NOT list_contains(column_names, key_column)
