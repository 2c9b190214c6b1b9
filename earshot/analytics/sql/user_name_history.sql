WITH events AS (
    SELECT user_id, name, NULL::TIMESTAMP AS issued_at, NULL::BIGINT AS update_id FROM users
    UNION
    SELECT user_id, name, issued_at, update_id FROM user_updates
    WHERE list_contains(set_columns, 'name') AND user_id IN (SELECT user_id FROM users)
), versions AS (
    SELECT *, row_number() OVER issued AS place
    FROM events
    WINDOW issued AS (PARTITION BY user_id ORDER BY issued_at NULLS FIRST, update_id)
    QUALIFY place = 1 OR name IS DISTINCT FROM lag(name) OVER issued
)
SELECT user_id, row_number() OVER opened AS version_no, name, issued_at AS valid_from,
       lead(issued_at) OVER opened AS valid_to
FROM versions
WINDOW opened AS (PARTITION BY user_id ORDER BY place)
