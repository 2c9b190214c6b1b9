WITH asked AS (
    SELECT unnest(['user_id', 'device_id', 'command_id', 'skill_id', 'interaction_id']) AS col,
           unnest([user_id, device_id, command_id, skill_id, interaction_id]) AS id, new_id
    FROM admin_requests
    WHERE kind = 'rekey'
)
SELECT table_name, fk AS constraint_name, id::TEXT AS row_key, count(*) AS n
FROM (
-- include: references
) AS r
WHERE parent_exists
  AND EXISTS (SELECT 1 FROM asked a WHERE a.col = r.col AND a.id = r.id AND a.new_id <> a.id)
GROUP BY table_name, fk, id
