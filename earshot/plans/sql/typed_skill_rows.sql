WITH
-- include: value_rows
SELECT row_id, given['skill_id']::BIGINT AS skill_id, given['skill_name'] AS skill_name,
       given['skill_category'] AS skill_category, given['launch_count']::INT AS launch_count,
       given['user_rating']::DOUBLE AS user_rating, given['developer'] AS developer
FROM value_rows
WHERE table_name = 'skills' AND usable
