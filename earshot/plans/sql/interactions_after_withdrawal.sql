WITH withdrawn AS (
    SELECT skill_id FROM skills JOIN admin_requests USING (skill_id) WHERE kind = 'delete'
)
SELECT * REPLACE (CASE WHEN skill_id NOT IN (FROM withdrawn) THEN skill_id END AS skill_id)
FROM interactions
