SELECT device_name, command_text
FROM voice_commands JOIN devices USING (user_id)
ORDER BY device_name NULLS LAST, command_text NULLS LAST
