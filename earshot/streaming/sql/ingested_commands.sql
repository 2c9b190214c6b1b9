WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
                WHEN length(rtrim(command_text, ' ')) > 255
                  OR length(rtrim(success_status, ' ')) > 50
                  OR length(rtrim(voice_profile, ' ')) > 50 THEN 'too_long'
                ELSE 'loaded' END AS verdict
    FROM voice_commands
)
SELECT * FROM judged WHERE verdict <> 'loaded'
UNION ALL
SELECT * REPLACE (left(command_text, 255) AS command_text,
                  left(success_status, 50) AS success_status,
                  left(voice_profile, 50) AS voice_profile)
FROM judged WHERE verdict = 'loaded'
