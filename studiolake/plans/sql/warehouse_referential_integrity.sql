-- uses: dim_members, dim_classes, dim_trainers, dim_time
-- uses: fact_bookings, fact_activity_daily, fact_class_sessions, fact_member_activity_windowed
WITH links(table_name, column_name, ids) AS (
    SELECT 'fact_bookings', 'member_id', list(member_id) FROM fact_bookings
    UNION ALL SELECT 'fact_bookings', 'class_id', list(class_id) FROM fact_bookings
    UNION ALL SELECT 'fact_bookings', 'trainer_id', list(trainer_id) FROM fact_bookings
    UNION ALL SELECT 'fact_bookings', 'class_session_id', list(class_session_id) FROM fact_bookings
    UNION ALL SELECT 'fact_activity_daily', 'member_id', list(member_id) FROM fact_activity_daily
    UNION ALL SELECT 'fact_activity_daily', 'date', list(epoch_us(date)) FROM fact_activity_daily
    UNION ALL SELECT 'fact_class_sessions', 'class_id', list(class_id) FROM fact_class_sessions
    UNION ALL SELECT 'fact_class_sessions', 'trainer_id', list(trainer_id) FROM fact_class_sessions
    UNION ALL
    SELECT 'fact_member_activity_windowed', 'member_id', list(member_id)
    FROM fact_member_activity_windowed
), parent_tables(column_name, parent_table) AS (
    VALUES ('member_id', 'dim_members'), ('class_id', 'dim_classes'), ('date', 'dim_time'),
           ('trainer_id', 'dim_trainers'), ('class_session_id', 'fact_class_sessions')
), parents(parent_column, parent_id) AS (
    SELECT 'member_id', member_id FROM dim_members
    UNION SELECT 'class_id', class_id FROM dim_classes
    UNION SELECT 'trainer_id', trainer_id FROM dim_trainers
    UNION SELECT 'date', epoch_us(date) FROM dim_time
    UNION SELECT 'class_session_id', class_session_id FROM fact_class_sessions
)
SELECT table_name, column_name, parent_table,
       count(id) FILTER (parent_id IS NULL) AS violations,
       count(DISTINCT id) FILTER (parent_id IS NULL) AS missing_keys,
       count(id) FILTER (parent_id IS NULL) = 0 AS passed
FROM (SELECT * EXCLUDE (ids), unnest(coalesce(ids, [NULL])) AS id FROM links)
JOIN parent_tables USING (column_name)
LEFT JOIN parents ON parent_column = column_name AND parent_id = id
GROUP BY 1, 2, 3
