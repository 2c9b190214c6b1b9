-- Each user as stored (version 0) and after each applied update, taken one at a time.
WITH RECURSIVE applied AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY issued_at, update_id) AS version
    FROM (SELECT DISTINCT * FROM user_updates)
    WHERE (list_contains(set_columns, 'name') AND length(rtrim(name, ' ')) > 100
           OR list_contains(set_columns, 'device_type') AND length(rtrim(device_type, ' ')) > 50
           OR list_contains(set_columns, 'location') AND length(rtrim(location, ' ')) > 100)
          IS NOT TRUE
), versions AS (
    SELECT *, 0::BIGINT AS version, name AS old_name, NULL::TIMESTAMP AS issued_at,
           NULL::BIGINT AS update_id
    FROM users
    UNION ALL
    SELECT v.user_id, if(list_contains(set_columns, 'name'), left(a.name, 100), v.name),
           email, registration_date,
           if(list_contains(set_columns, 'device_type'), left(a.device_type, 50), v.device_type),
           if(list_contains(set_columns, 'location'), left(a.location, 100), v.location),
           a.version, v.name, a.issued_at, a.update_id
    FROM versions v JOIN applied a ON a.user_id = v.user_id AND a.version = v.version + 1
)
FROM versions
