-- uses: utc_bookings, utc_sessions, utc_cancellations
SELECT booking_id, member_id, class_id, trainer_id, booking_time, class_time, status,
       cancellation_time, status = 'cancelled' AS is_cancelled,
       coalesce(cancellation_time > class_time - INTERVAL 24 HOUR, false) AS is_late_cancel,
       status = 'no_show' AS is_no_show, status = 'attended' AS is_attended,
       schedule_id AS class_session_id
FROM (
    SELECT b.*, s.class_id, s.trainer_id, s.class_time, c.cancellation_time,
           CASE WHEN c.cancellation_time IS NOT NULL THEN 'cancelled'
                WHEN a.status = 'attended' THEN 'attended' ELSE 'no_show' END AS status
    FROM utc_bookings b
    LEFT JOIN utc_sessions s ON s.schedule_id = b.schedule_id
    LEFT JOIN utc_cancellations c ON c.booking_id = b.booking_id
    LEFT JOIN attendance a ON a.booking_id = b.booking_id
)
