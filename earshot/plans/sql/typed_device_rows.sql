WITH
-- include: value_rows
SELECT row_id, given['device_id']::BIGINT AS device_id, given['device_name'] AS device_name,
       given['device_model'] AS device_model, given['user_id']::BIGINT AS user_id,
       given['last_used']::TIMESTAMP AS last_used, given['purchase_date']::DATE AS purchase_date,
       bad_columns
FROM value_rows
WHERE table_name = 'devices' AND well_formed
