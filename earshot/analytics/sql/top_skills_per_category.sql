SELECT skill_category, (row_number() OVER best)::INT AS rank,
       skill_id, skill_name, user_rating, launch_count
FROM skills
-- DuckDB can fold isnan() to false, because Parquet statistics leave NaN out.
WHERE skill_category IS NOT NULL AND user_rating::TEXT NOT LIKE '%nan'
WINDOW best AS (
    PARTITION BY skill_category ORDER BY user_rating DESC, launch_count DESC NULLS LAST, skill_id
)
QUALIFY rank <= 5
