WITH events AS (
    SELECT device_id, user_id, NULL::TIMESTAMP AS issued_at, NULL::BIGINT AS update_id FROM devices
    UNION
    SELECT device_id, user_id, issued_at, update_id
    FROM device_updates SEMI JOIN devices USING (device_id) SEMI JOIN users USING (user_id)
    WHERE list_contains(set_columns, 'user_id')
      AND (list_contains(set_columns, 'device_name') AND length(rtrim(device_name, ' ')) > 100)
          IS NOT TRUE
), versions AS (
    SELECT *, row_number() OVER issued AS place
    FROM events
    WINDOW issued AS (PARTITION BY device_id ORDER BY issued_at NULLS FIRST, update_id)
    QUALIFY place = 1 OR user_id IS DISTINCT FROM lag(user_id) OVER issued
)
SELECT device_id, row_number() OVER opened AS version_no, user_id, issued_at AS valid_from,
       lead(issued_at) OVER opened AS valid_to
FROM versions
WINDOW opened AS (PARTITION BY device_id ORDER BY place)
