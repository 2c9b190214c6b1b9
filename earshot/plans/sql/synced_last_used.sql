SELECT device_id, d.user_id, last_used AS old_last_used, max(command_ts) AS new_last_used
FROM devices d JOIN device_commands USING (device_id) JOIN voice_commands USING (command_id)
WHERE command_ts IS NOT NULL AND (last_used IS NULL OR last_used < command_ts)
GROUP BY ALL
