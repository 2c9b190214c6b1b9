WITH
-- include: value_rows
SELECT row_id, given['user_id']::BIGINT AS user_id, given['old_name'] AS old_name,
       given['new_name'] AS new_name,
       if(list_contains(column_names, 'update_timestamp'), given['update_timestamp']::TIMESTAMP,
          issued_at) AS update_timestamp
FROM value_rows
WHERE table_name = 'user_audit_log' AND usable
