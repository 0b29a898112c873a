-- Each link is one row that lists its values, so that an empty table still has its row.
WITH links(table_name, column_name, parent_table, ids) AS (
    SELECT 'classes', 'trainer_id', 'trainers', list(trainer_id) FROM classes
    UNION ALL SELECT 'schedules', 'class_id', 'classes', list(class_id) FROM schedules
    UNION ALL SELECT 'schedules', 'trainer_id', 'trainers', list(trainer_id) FROM schedules
    UNION ALL SELECT 'bookings', 'member_id', 'members', list(member_id) FROM bookings
    UNION ALL SELECT 'bookings', 'schedule_id', 'schedules', list(schedule_id) FROM bookings
    UNION ALL SELECT 'cancellations', 'booking_id', 'bookings', list(booking_id) FROM cancellations
    UNION ALL SELECT 'attendance', 'booking_id', 'bookings', list(booking_id) FROM attendance
    UNION ALL SELECT 'check_ins', 'member_id', 'members', list(member_id) FROM check_ins
    UNION ALL SELECT 'check_ins', 'schedule_id', 'schedules', list(schedule_id) FROM check_ins
    UNION ALL SELECT 'payments', 'member_id', 'members', list(member_id) FROM payments
    UNION ALL
    SELECT 'trainer_sessions', 'trainer_id', 'trainers', list(trainer_id) FROM trainer_sessions
    UNION ALL
    SELECT 'trainer_sessions', 'member_id', 'members', list(member_id) FROM trainer_sessions
    UNION ALL
    SELECT 'trainer_sessions', 'schedule_id', 'schedules', list(schedule_id) FROM trainer_sessions
), parents(parent, parent_id) AS (
    SELECT 'members', member_id FROM members
    UNION SELECT 'trainers', trainer_id FROM trainers
    UNION SELECT 'classes', class_id FROM classes
    UNION SELECT 'schedules', schedule_id FROM schedules
    UNION SELECT 'bookings', booking_id FROM bookings
)
SELECT table_name, column_name, parent_table,
       count(id) FILTER (parent IS NULL) AS violations,
       count(DISTINCT id) FILTER (parent IS NULL) AS missing_keys,
       count(id) FILTER (parent IS NULL) = 0 AS passed
FROM (SELECT * EXCLUDE (ids), unnest(coalesce(ids, [NULL])) AS id FROM links)
LEFT JOIN parents ON parent = parent_table AND parent_id = id
GROUP BY 1, 2, 3
