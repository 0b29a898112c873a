-- Every booking once, with its session and a single outcome.
-- uses: utc_bookings, utc_sessions, utc_cancellations
SELECT b.*, s.* EXCLUDE (schedule_id), c.cancellation_time,
       CASE WHEN c.cancellation_time IS NOT NULL THEN 'cancelled'
            WHEN b.booking_id IN (SELECT booking_id FROM attendance WHERE status = 'attended')
                THEN 'attended'
            ELSE 'no_show' END AS outcome
FROM utc_bookings b
LEFT JOIN utc_sessions s ON s.schedule_id = b.schedule_id
LEFT JOIN (
    SELECT booking_id, min(cancellation_time) AS cancellation_time
    FROM utc_cancellations GROUP BY booking_id
) c ON c.booking_id = b.booking_id
