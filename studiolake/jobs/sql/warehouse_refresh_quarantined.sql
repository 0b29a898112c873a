-- uses: utc_bookings, utc_sessions
WITH kept_members AS (
    SELECT * FROM members WHERE join_date <= DATE '2024-07-01'
), kept_sessions AS (
    SELECT * FROM utc_sessions WHERE class_id IS NOT NULL AND minutes > 0
), kept_bookings AS (
    SELECT b.*, booking_date - join_date AS age
    FROM utc_bookings b JOIN kept_members USING (member_id) JOIN kept_sessions USING (schedule_id)
    WHERE (booking_time > class_time) IS NOT TRUE
      AND (SELECT count(*) FROM cancellations c WHERE c.booking_id = b.booking_id) <= 1
      AND (SELECT count(*) FROM attendance a WHERE a.booking_id = b.booking_id) <= 1
), counted(table_name, stored_rows) AS (
    SELECT unnest(['dim_members', 'member_features_30d', 'member_lifetime_summary',
                   'member_engagement_features', 'member_cohort_assignments']), count(*)
    FROM kept_members
    UNION ALL SELECT 'dim_classes', count(*) FROM classes
    UNION ALL SELECT 'dim_trainers', count(*) FROM trainers
    UNION ALL
    SELECT 'dim_time', coalesce(max(d) - min(d) + 1, 0)
    FROM (
        SELECT booking_date AS d FROM kept_bookings
        UNION ALL SELECT class_time::DATE FROM kept_sessions
    )
    UNION ALL SELECT 'fact_bookings', count(*) FROM kept_bookings
    UNION ALL SELECT 'fact_class_sessions', count(*) FROM kept_sessions
    UNION ALL
    SELECT 'fact_activity_daily', count(DISTINCT (member_id, booking_date))
    FROM kept_bookings WHERE booking_date IS NOT NULL
    UNION ALL
    SELECT 'fact_member_activity_windowed', count(DISTINCT (member_id, n, age // n))
    FROM (SELECT *, unnest([7, 30, 90]) AS n FROM kept_bookings WHERE age >= 0)
    UNION ALL
    SELECT 'quarantine_members', count(*) FROM members ANTI JOIN kept_members USING (member_id)
    UNION ALL
    SELECT 'quarantine_schedules', count(*)
    FROM schedules ANTI JOIN kept_sessions USING (schedule_id)
    UNION ALL
    SELECT 'quarantine_bookings', count(*) FROM bookings ANTI JOIN kept_bookings USING (booking_id)
)
SELECT * FROM counted
