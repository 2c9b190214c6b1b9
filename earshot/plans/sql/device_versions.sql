-- Each device as stored (version 0) and after each applied update, taken one at a time.
WITH RECURSIVE applied AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY issued_at, update_id) AS version
    FROM (SELECT DISTINCT * FROM device_updates)
    WHERE (NOT list_contains(set_columns, 'user_id') OR user_id IN (SELECT user_id FROM users))
      AND (list_contains(set_columns, 'device_name') AND length(rtrim(device_name, ' ')) > 100)
          IS NOT TRUE
), versions AS (
    SELECT *, 0::BIGINT AS version, user_id AS old_user_id, last_used AS old_last_used,
           false AS audited, NULL::TIMESTAMP AS issued_at, NULL::BIGINT AS update_id
    FROM devices
    UNION ALL
    SELECT v.device_id,
           if(list_contains(set_columns, 'device_name'), left(a.device_name, 100), v.device_name),
           device_model, if(list_contains(set_columns, 'user_id'), a.user_id, v.user_id),
           if(list_contains(set_columns, 'last_used'), a.last_used, v.last_used), purchase_date,
           a.version, v.user_id, v.last_used, list_contains(set_columns, 'last_used'),
           a.issued_at, a.update_id
    FROM versions v JOIN applied a ON a.device_id = v.device_id AND a.version = v.version + 1
)
FROM versions
