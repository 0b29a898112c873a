WITH counted(table_name, row_count, names, filled) AS (
    SELECT 'members', count(*),
           ['member_id', 'full_name', 'email', 'phone', 'date_of_birth', 'join_date',
            'membership_tier', 'is_active'],
           [count(member_id), count(full_name), count(email), count(phone), count(date_of_birth),
            count(join_date), count(membership_tier), count(is_active)]
    FROM members
    UNION ALL
    SELECT 'trainers', count(*),
           ['trainer_id', 'full_name', 'email', 'hire_date', 'specialty', 'hourly_rate'],
           [count(trainer_id), count(full_name), count(email), count(hire_date), count(specialty),
            count(hourly_rate)]
    FROM trainers
    UNION ALL
    SELECT 'classes', count(*),
           ['class_id', 'class_name', 'trainer_id', 'capacity', 'duration_minutes', 'class_type'],
           [count(class_id), count(class_name), count(trainer_id), count(capacity),
            count(duration_minutes), count(class_type)]
    FROM classes
    UNION ALL
    SELECT 'schedules', count(*),
           ['schedule_id', 'class_id', 'trainer_id', 'scheduled_at', 'capacity', 'status'],
           [count(schedule_id), count(class_id), count(trainer_id), count(scheduled_at),
            count(capacity), count(status)]
    FROM schedules
    UNION ALL
    SELECT 'bookings', count(*), ['booking_id', 'member_id', 'schedule_id', 'booked_at'],
           [count(booking_id), count(member_id), count(schedule_id), count(booked_at)]
    FROM bookings
    UNION ALL
    SELECT 'cancellations', count(*), ['booking_id', 'cancelled_at', 'cancellation_type'],
           [count(booking_id), count(cancelled_at), count(cancellation_type)]
    FROM cancellations
    UNION ALL
    SELECT 'attendance', count(*), ['booking_id', 'status'], [count(booking_id), count(status)]
    FROM attendance
    UNION ALL
    SELECT 'trainer_sessions', count(*),
           ['session_id', 'trainer_id', 'member_id', 'session_date', 'duration_minutes',
            'rate_charged', 'schedule_id'],
           [count(session_id), count(trainer_id), count(member_id), count(session_date),
            count(duration_minutes), count(rate_charged), count(schedule_id)]
    FROM trainer_sessions
    UNION ALL
    SELECT 'payments', count(*),
           ['payment_id', 'member_id', 'amount', 'payment_date', 'payment_type', 'notes'],
           [count(payment_id), count(member_id), count(amount), count(payment_date),
            count(payment_type), count(notes)]
    FROM payments
)
SELECT table_name, unnest(names) AS column_name,
       unnest(generate_series(1, len(names)))::INT AS column_position, row_count,
       row_count - unnest(filled) AS null_count
FROM counted
