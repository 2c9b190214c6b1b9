SELECT skill_id, count(DISTINCT interaction_id) AS new_launches,
       coalesce(max(launch_count), 0) + count(DISTINCT interaction_id) AS launch_count,
       max(interaction_date) AS last_launch_date
FROM skills LEFT JOIN interactions USING (skill_id)
GROUP BY skill_id
