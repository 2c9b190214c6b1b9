WITH members AS (
    SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM users
)
SELECT cohort_month, date_diff('month', cohort_month, command_ts::DATE)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_users,
       count(DISTINCT user_id) / cohort_users AS retention
FROM members JOIN voice_commands USING (user_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_users
