SELECT c.command_id, c.user_id, command_ts, interaction_id, skill_id, duration
FROM (SELECT DISTINCT * FROM voice_commands) c
LEFT JOIN (SELECT DISTINCT * FROM interactions) i
  ON i.command_id = c.command_id AND interaction_date - command_ts::DATE BETWEEN 0 AND 2
WHERE command_ts IS NOT NULL
