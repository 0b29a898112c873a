WITH counted(table_name, column_name, violations) AS (
    SELECT 'members', 'membership_tier', count(*) FROM members
    WHERE membership_tier NOT IN ('basic', 'standard', 'premium')
    UNION ALL
    SELECT 'classes', 'class_type', count(*) FROM classes
    WHERE class_type NOT IN ('cardio', 'strength', 'flexibility', 'hiit')
    UNION ALL
    SELECT 'schedules', 'status', count(*) FROM schedules
    WHERE status NOT IN ('scheduled', 'completed', 'cancelled')
    UNION ALL
    SELECT 'cancellations', 'cancellation_type', count(*) FROM cancellations
    WHERE cancellation_type NOT IN ('early', 'late', 'system')
    UNION ALL
    SELECT 'payments', 'payment_type', count(*) FROM payments
    WHERE payment_type NOT IN ('membership', 'personal_training', 'drop_in')
    UNION ALL
    SELECT 'classes', 'capacity', count(*) FROM classes WHERE capacity < 1 OR capacity > 100
    UNION ALL
    SELECT 'classes', 'duration_minutes', count(*) FROM classes WHERE duration_minutes <= 0
    UNION ALL SELECT 'trainers', 'hourly_rate', count(*) FROM trainers WHERE hourly_rate <= 0
    UNION ALL SELECT 'payments', 'amount', count(*) FROM payments WHERE amount <= 0
    UNION ALL
    SELECT 'trainer_sessions', 'duration_minutes', count(*) FROM trainer_sessions
    WHERE duration_minutes <= 0
    UNION ALL
    SELECT 'trainer_sessions', 'rate_charged', count(*) FROM trainer_sessions
    WHERE rate_charged <= 0
)
SELECT *, violations = 0 AS passed FROM counted
