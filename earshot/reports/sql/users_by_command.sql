SELECT DISTINCT name, email
FROM users
WHERE user_id IN (SELECT user_id FROM voice_commands WHERE command_text = 'Check my inbox')
