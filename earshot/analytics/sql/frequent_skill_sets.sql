WITH RECURSIVE enabled AS (
    SELECT DISTINCT user_id, skill_id FROM user_skills
    WHERE user_id IS NOT NULL AND skill_id IS NOT NULL
), everyone AS (
    SELECT count(DISTINCT user_id) AS n FROM enabled
), held (user_id, skills, holders) AS (
    SELECT user_id, [skill_id], count(*) OVER (PARTITION BY skill_id) FROM enabled
    UNION ALL
    SELECT user_id, list_append(skills, skill_id), count(*) OVER (PARTITION BY skills, skill_id)
    FROM held JOIN enabled USING (user_id)
    WHERE skill_id > skills[-1] AND len(skills) < 4
      AND holders >= 3 AND holders * 1000 >= (SELECT n FROM everyone)
)
SELECT DISTINCT array_to_string(skills, ',') AS skill_ids, len(skills)::INT AS set_size,
       holders AS n_users, holders / (SELECT n FROM everyone) AS support
FROM held
WHERE len(skills) >= 2 AND holders >= 3 AND holders * 1000 >= (SELECT n FROM everyone)
