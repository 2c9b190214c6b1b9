SELECT skill_id, skill_name, skill_category, launch_count, user_rating, developer
FROM skills
ORDER BY user_rating DESC NULLS FIRST, skill_id
