WITH primary_keys(table_name, total, filled, different) AS (
    SELECT 'members', count(*), count(member_id), count(DISTINCT [member_id]) FROM members
    UNION ALL
    SELECT 'trainers', count(*), count(trainer_id), count(DISTINCT [trainer_id]) FROM trainers
    UNION ALL
    SELECT 'classes', count(*), count(class_id), count(DISTINCT [class_id]) FROM classes
    UNION ALL
    SELECT 'schedules', count(*), count(schedule_id), count(DISTINCT [schedule_id]) FROM schedules
    UNION ALL
    SELECT 'bookings', count(*), count(booking_id), count(DISTINCT [booking_id]) FROM bookings
    UNION ALL
    SELECT 'payments', count(*), count(payment_id), count(DISTINCT [payment_id]) FROM payments
    UNION ALL
    SELECT 'trainer_sessions', count(*), count(session_id), count(DISTINCT [session_id])
    FROM trainer_sessions
    UNION ALL
    SELECT 'check_ins', count(*), count(member_id) FILTER (schedule_id IS NOT NULL),
           count(DISTINCT [member_id, schedule_id])
    FROM check_ins
), counted(table_name, check_name, violations) AS (
    SELECT table_name, 'key_not_null', total - filled FROM primary_keys
    UNION ALL
    SELECT table_name, 'key_unique', total - different FROM primary_keys
    UNION ALL
    SELECT 'members', 'email_unique', count(email) - count(DISTINCT email) FROM members
    UNION ALL
    SELECT 'trainers', 'email_unique', count(email) - count(DISTINCT email) FROM trainers
    UNION ALL
    SELECT 'cancellations', 'one_per_booking', count(booking_id) - count(DISTINCT booking_id)
    FROM cancellations
    UNION ALL
    SELECT 'attendance', 'one_per_booking', count(booking_id) - count(DISTINCT booking_id)
    FROM attendance
)
SELECT *, violations = 0 AS passed FROM counted
