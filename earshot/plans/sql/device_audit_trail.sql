SELECT row_number() OVER (ORDER BY issued_at, update_id) AS audit_id, device_id,
       old_user_id AS user_id, old_last_used, last_used AS new_last_used,
       issued_at AS change_timestamp
FROM (
-- include: device_versions
)
WHERE audited
