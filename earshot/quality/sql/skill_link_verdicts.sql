WITH listed AS (
    SELECT interaction_id, list(DISTINCT skill_id) AS skills
    FROM skill_usage
    WHERE skill_id IS NOT NULL
    GROUP BY ALL
)
SELECT interaction_date,
       CASE WHEN skill_id IS NULL AND skills IS NULL THEN 'neither'
            WHEN skill_id IS NULL THEN 'usage_only'
            WHEN skills IS NULL THEN 'interaction_only'
            WHEN list_contains(skills, skill_id) THEN 'agree'
            ELSE 'conflict' END AS verdict,
       count(*) AS n_interactions, count(*) FILTER (len(skills) >= 2) AS n_multi_skill
FROM (SELECT DISTINCT * FROM interactions) LEFT JOIN listed USING (interaction_id)
GROUP BY ALL
