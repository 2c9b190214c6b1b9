WITH spoke AS (
    SELECT user_id, min(command_ts)::DATE AS first_day
    FROM users JOIN voice_commands USING (user_id)
    WHERE success_status = 'ok' AND command_ts::DATE >= registration_date
    GROUP BY ALL
), enabled AS (
    SELECT * FROM spoke JOIN user_skills USING (user_id)
    WHERE skill_id IS NOT NULL AND date_enabled >= first_day
), used AS (
    SELECT user_id FROM enabled JOIN interactions USING (user_id, skill_id)
    WHERE interaction_date >= date_enabled
)
SELECT date_trunc('month', registration_date)::DATE AS cohort_month, count(*) AS n_registered,
       count(*) FILTER (user_id IN (SELECT user_id FROM spoke)) AS n_spoke,
       count(*) FILTER (user_id IN (SELECT user_id FROM enabled)) AS n_enabled,
       count(*) FILTER (user_id IN (SELECT user_id FROM used)) AS n_used
FROM users
WHERE registration_date IS NOT NULL
GROUP BY ALL
