SELECT DISTINCT link_kind, linked_id, command_id, linked_user_id, user_id AS speaker_id
FROM (
    SELECT 'interaction', interaction_id, command_id, user_id FROM interactions
    UNION ALL
    SELECT 'device', device_id, command_id, user_id
    FROM device_commands JOIN devices USING (device_id)
) AS links (link_kind, linked_id, command_id, linked_user_id)
JOIN voice_commands USING (command_id)
WHERE linked_user_id <> user_id
