WITH
-- include: value_rows
, typed AS (
    SELECT row_id, batch_id, usable, list_contains(column_names, 'user_id') AS supplies_id,
           given['user_id']::BIGINT AS id, given,
           if(length(rtrim(given['email'], ' ')) > 100, given['email'], left(given['email'], 100))
               AS email
    FROM value_rows
    WHERE table_name = 'users'
), judged AS (
    SELECT *, (
        NOT usable OR supplies_id AND id IS NULL
        OR row_id IN (SELECT row_id FROM cells WHERE length(rtrim(literal, ' ')) > max_length)
        OR id IN (SELECT user_id FROM users)
        OR email IN (SELECT left(email, 100) FROM users WHERE length(rtrim(email, ' ')) <= 100)
        OR id IS NOT NULL AND min(row_id) FILTER (usable) OVER (PARTITION BY id) < row_id
        OR email IS NOT NULL AND min(row_id) FILTER (usable) OVER (PARTITION BY email) < row_id
    ) IS TRUE AS bad
    FROM typed
), accepted AS (
    SELECT * FROM judged QUALIFY NOT bool_or(bad) OVER (PARTITION BY batch_id)
)
SELECT row_id,
       coalesce(id, greatest(99, (SELECT max(user_id) FROM users), max(id) OVER ())
                    + row_number() OVER (PARTITION BY supplies_id ORDER BY row_id)) AS user_id,
       left(given['name'], 100) AS name, email,
       given['registration_date']::DATE AS registration_date,
       left(given['device_type'], 50) AS device_type, left(given['location'], 100) AS location
FROM accepted
