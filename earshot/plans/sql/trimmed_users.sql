WITH
-- include: loaded_owners
, stored AS (
    SELECT user_id, left(name, 100) AS name, left(email, 100) AS email, registration_date,
           left(device_type, 50) AS device_type, left(location, 100) AS location
    FROM loaded_users
), audited AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) AS audit_id, name AS old_name,
           trim(name, ' ') AS new_name
    FROM stored
    WHERE name LIKE ' %' OR name LIKE '% ' OR location LIKE ' %' OR location LIKE '% '
)
SELECT user_id, trim(name, ' ') AS name, email, registration_date, device_type,
       trim(location, ' ') AS location, audit_id, old_name, new_name
FROM stored LEFT JOIN audited USING (user_id)
