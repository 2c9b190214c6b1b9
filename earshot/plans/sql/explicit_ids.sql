WITH RECURSIVE
-- include: value_rows
, taken AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY row_id) AS place, row_id,
           given['interaction_id']::BIGINT AS id
    FROM value_rows
    WHERE table_name = 'interactions' AND usable
      AND (given['interaction_id'] IS NOT NULL OR NOT list_contains(column_names, 'interaction_id'))
), walk (place, highest) AS (
    SELECT 0::BIGINT, greatest(0, max(interaction_id)) FROM interactions
    UNION ALL
    SELECT taken.place, CASE WHEN id IS NULL THEN highest + 1 ELSE greatest(highest, id) END
    FROM walk JOIN taken ON taken.place = walk.place + 1
)
SELECT row_id, coalesce(id, highest) AS interaction_id, id IS NOT NULL AS supplied,
       coalesce(id, highest) IN (SELECT interaction_id FROM interactions)
       OR row_number() OVER (PARTITION BY coalesce(id, highest) ORDER BY row_id) > 1 AS collides
FROM taken JOIN walk USING (place)
