-- Each value is its text, beside the number by which it sorts if it is one. Dates and times sort as text.
WITH texts AS (
    SELECT 'users' AS table_name, COLUMNS(*)::TEXT FROM users
    UNION ALL BY NAME SELECT 'skills' AS table_name, COLUMNS(*)::TEXT FROM skills
    UNION ALL BY NAME SELECT 'devices' AS table_name, COLUMNS(*)::TEXT FROM devices
    UNION ALL BY NAME SELECT 'voice_commands' AS table_name, COLUMNS(*)::TEXT FROM voice_commands
    UNION ALL BY NAME SELECT 'interactions' AS table_name, COLUMNS(*)::TEXT FROM interactions
    UNION ALL BY NAME SELECT 'user_skills' AS table_name, COLUMNS(*)::TEXT FROM user_skills
    UNION ALL BY NAME SELECT 'device_commands' AS table_name, COLUMNS(*)::TEXT FROM device_commands
    UNION ALL BY NAME SELECT 'skill_usage' AS table_name, COLUMNS(*)::TEXT FROM skill_usage
), declared AS (
    SELECT table_name, column_name, data_type FROM information_schema.columns
    WHERE table_name IN ('users', 'skills', 'devices', 'voice_commands', 'interactions', 'user_skills',
                         'device_commands', 'skill_usage')
), counted AS (
    SELECT table_name, column_name, count(*) AS n,
           CASE data_type
               WHEN 'TIMESTAMP' THEN strftime(cell::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f')
               WHEN 'DOUBLE' THEN replace(replace(cell, 'nan', 'NaN'), 'inf', 'Infinity')
               ELSE cell
           END AS shown,
           (if(data_type LIKE '%INT%', cell::BIGINT, 0), if(data_type = 'DOUBLE', cell::DOUBLE, 0), shown) AS rank
    FROM (FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name))))
    JOIN declared USING (table_name, column_name)
    GROUP BY table_name, column_name, data_type, cell
)
SELECT table_name, column_name, coalesce(sum(n), 0) AS n_rows,
       coalesce(sum(n) FILTER (shown IS NULL), 0) AS n_null, count(shown) AS n_distinct,
       any_value(shown ORDER BY rank) AS min_value, any_value(shown ORDER BY rank DESC) AS max_value,
       any_value(shown ORDER BY n DESC, rank) AS top_value,
       coalesce(max(n) FILTER (shown IS NOT NULL), 0) AS top_count,
       if(data_type = 'VARCHAR', max(length(shown)), NULL) AS max_length,
       if(data_type = 'VARCHAR', coalesce(sum(n) FILTER (trim(shown, ' ') = ''), 0), NULL) AS n_blank
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
