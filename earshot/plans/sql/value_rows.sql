-- Common table expressions that judge the insert feed: `cells` has one row for each literal, and
-- `value_rows` one for each feed row, with a map `given` from column names to fitting literals.
declared (table_name, col, max_length) AS (
    SELECT table_name, unnest(cols), unnest(lengths)
    FROM (VALUES
        ('users', ['name', 'email', 'device_type', 'location', 'user_id', 'registration_date'],
         [100, 100, 50, 100]),
        ('skills', ['skill_name', 'skill_category', 'developer', 'skill_id', 'launch_count',
                    'user_rating'], [100, 50, 100]),
        ('devices', ['device_name', 'device_model', 'device_id', 'user_id', 'last_used',
                     'purchase_date'], [100, 50]),
        ('voice_commands', ['command_text', 'success_status', 'voice_profile', 'command_id',
                            'command_ts', 'response_time', 'user_id'], [255, 50, 50]),
        ('interactions', ['interaction_id', 'user_id', 'command_id', 'skill_id', 'duration',
                          'interaction_date'], []),
        ('user_skills', ['user_id', 'skill_id', 'date_enabled'], []),
        ('device_commands', ['device_id', 'command_id', 'usage_count'], []),
        ('skill_usage', ['skill_id', 'interaction_id', 'usage_frequency'], []),
        ('user_audit_log', ['old_name', 'new_name', 'audit_id', 'user_id', 'update_timestamp'],
         [100, 100]),
        ('device_usage_audit', ['audit_id', 'device_id', 'user_id', 'old_last_used',
                                'new_last_used', 'change_timestamp'], [])
    ) AS tables (table_name, cols, lengths)
), cells AS (
    SELECT row_id, table_name, col, literal, declared.col IS NOT NULL AS known, max_length,
           trim(literal, ' ') AS bare,
           literal IS NULL OR max_length IS NOT NULL OR CASE
               WHEN col SIMILAR TO 'date_.*|.*_date'
               THEN regexp_full_match(bare, '\d{4}-\d\d-\d\d')
                    AND bare >= '0001' AND try_cast(bare AS DATE) IS NOT NULL
               WHEN col SIMILAR TO '.*(_ts|timestamp|last_used)'
               THEN regexp_full_match(bare, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    AND bare >= '0001' AND try_cast(bare AS TIMESTAMP) IS NOT NULL
               WHEN col = 'user_rating' THEN regexp_full_match(bare, '[+-]?\d+(\.\d+)?')
               ELSE regexp_full_match(bare, '[+-]?\d+')
                    AND if(suffix(col, '_id'), try_cast(bare AS BIGINT), try_cast(bare AS INT))
                        IS NOT NULL
           END AS fits
    FROM (
        SELECT row_id, table_name, unnest(column_names) AS col, unnest(literals) AS literal
        FROM insert_rows
    )
    LEFT JOIN declared USING (table_name, col)
), value_rows AS (
    SELECT r.*,
           coalesce(stored AND len(column_names) = len(literals)
                    AND len(column_names) = coalesce(n_known, 0), false) AS well_formed,
           bad_columns, well_formed AND bad_columns IS NULL AS usable,
           CASE WHEN well_formed THEN map_from_entries(entries) END AS given
    FROM insert_rows r
    LEFT JOIN (SELECT DISTINCT table_name, true AS stored FROM declared) USING (table_name)
    LEFT JOIN (
        SELECT row_id, count(DISTINCT col) FILTER (known) AS n_known,
               string_agg(col, ',' ORDER BY col) FILTER (NOT fits) AS bad_columns,
               list((col, if(max_length IS NULL, bare, literal))) FILTER (fits) AS entries
        FROM cells
        GROUP BY ALL
    ) USING (row_id)
)
