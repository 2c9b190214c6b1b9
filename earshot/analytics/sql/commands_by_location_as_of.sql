WITH placed AS (
    SELECT c.user_id, date_trunc('month', command_ts)::DATE AS month_start, u.location AS home,
           CASE WHEN update_id IS NULL THEN u.location ELSE m.location END AS location
    FROM voice_commands c
    JOIN users u USING (user_id)
    LEFT JOIN (SELECT * FROM user_updates WHERE list_contains(set_columns, 'location')) m
      ON m.user_id = c.user_id AND issued_at <= command_ts
    WHERE command_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY issued_at DESC, update_id DESC) = 1
)
SELECT location, month_start, count(*) AS n_commands, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (location IS DISTINCT FROM home) AS n_moved
FROM placed
GROUP BY ALL
