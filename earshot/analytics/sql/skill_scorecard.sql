WITH uses AS (
    SELECT p.skill_id, user_id, duration,
           (SELECT max(usage_frequency) FROM skill_usage u
            WHERE u.skill_id = p.skill_id AND u.interaction_id = p.interaction_id) AS frequency
    FROM (
        SELECT skill_id, interaction_id FROM interactions
        UNION SELECT skill_id, interaction_id FROM skill_usage
    ) p
    JOIN (SELECT DISTINCT * FROM interactions) USING (interaction_id)
), used AS (
    SELECT skill_id, count(DISTINCT user_id) AS active, count(*) AS n,
           avg(duration) FILTER (duration >= 0) AS avg_duration, sum(frequency) AS frequency
    FROM uses
    GROUP BY ALL
), unused AS (
    SELECT skill_id, user_id FROM user_skills EXCEPT SELECT skill_id, user_id FROM uses
)
SELECT skill_id, skill_name, developer,
       (SELECT count(DISTINCT user_id) FROM user_skills e WHERE e.skill_id = s.skill_id)
           AS enabled_users,
       coalesce(active, 0) AS active_users,
       (SELECT count(user_id) FROM unused e WHERE e.skill_id = s.skill_id) AS enabled_unused,
       coalesce(n, 0) AS n_interactions, avg_duration,
       coalesce(frequency, 0)::BIGINT AS total_frequency
FROM skills s LEFT JOIN used USING (skill_id)
