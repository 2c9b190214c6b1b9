WITH members AS (
-- include: analytics.duplicate_account_groups
), accounts AS (
    SELECT user_id, coalesce(keep_user_id, user_id) AS kept, keep_user_id IS NOT NULL AS grouped
    FROM users LEFT JOIN members USING (user_id)
), enabled AS (
    SELECT kept, min(date_enabled) AS date_enabled
    FROM user_skills JOIN accounts USING (user_id)
    WHERE grouped AND skill_id IS NOT NULL
    GROUP BY kept, skill_id
    UNION ALL
    SELECT kept, date_enabled
    FROM user_skills JOIN accounts USING (user_id)
    WHERE NOT grouped OR skill_id IS NULL
)
SELECT person AS user_id, n_accounts,
       (SELECT count(*) FROM devices JOIN accounts USING (user_id) WHERE kept = person) AS device_rows,
       (SELECT count(*) FROM voice_commands JOIN accounts USING (user_id) WHERE kept = person) AS command_rows,
       (SELECT count(*) FROM interactions JOIN accounts USING (user_id) WHERE kept = person) AS interaction_rows,
       (SELECT count(*) FROM enabled WHERE kept = person) AS skill_rows,
       (SELECT max(date_enabled) FROM enabled WHERE kept = person) AS last_enabled
FROM (SELECT kept AS person, count(*) AS n_accounts FROM accounts GROUP BY kept)
