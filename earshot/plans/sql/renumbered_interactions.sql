WITH new_users AS (
    SELECT user_id, 99 + row_number() OVER (ORDER BY user_id) AS id FROM users
), new_commands AS (
    SELECT DISTINCT command_id, 199 + dense_rank() OVER (ORDER BY command_id) AS id
    FROM voice_commands
), new_skills AS (
    SELECT skill_id, 399 + row_number() OVER (ORDER BY skill_id) AS id FROM skills
)
SELECT i.interaction_id AS old_interaction_id,
       row_number() OVER (ORDER BY i.interaction_id) AS interaction_id,
       new_users.id AS user_id, new_commands.id AS command_id, new_skills.id AS skill_id,
       duration, interaction_date
FROM (SELECT DISTINCT * FROM interactions) i
LEFT JOIN new_users USING (user_id)
LEFT JOIN new_commands USING (command_id)
LEFT JOIN new_skills USING (skill_id)
