SELECT row_number() OVER (ORDER BY issued_at, update_id) AS audit_id, user_id, old_name,
       name AS new_name, issued_at AS update_timestamp
FROM (
-- include: user_versions
)
WHERE version > 0
