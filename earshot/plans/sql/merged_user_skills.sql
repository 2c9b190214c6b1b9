WITH
-- include: value_rows
, target AS (
    SELECT user_id, skill_id, min(date_enabled) AS old_date, true AS present
    FROM user_skills
    WHERE user_id IS NOT NULL AND skill_id IS NOT NULL
    GROUP BY user_id, skill_id
), incoming AS (
    SELECT given['user_id']::BIGINT AS user_id, given['skill_id']::BIGINT AS skill_id,
           given['date_enabled']::DATE AS new_date,
           list_contains(column_names, 'date_enabled') AS dated
    FROM value_rows
    WHERE table_name = 'user_skills' AND usable
    QUALIFY row_number() OVER (PARTITION BY user_id, skill_id ORDER BY dated DESC, row_id DESC) = 1
)
SELECT user_id, skill_id, if(dated, new_date, old_date) AS date_enabled,
       CASE WHEN present IS NULL THEN 'inserted'
            WHEN date_enabled IS DISTINCT FROM old_date THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM target
FULL JOIN (FROM incoming SEMI JOIN users USING (user_id) SEMI JOIN skills USING (skill_id))
USING (user_id, skill_id)
