WITH booked AS (
    SELECT member_id, schedule_id, count(*) AS n,
           bool_or(booking_id IN (SELECT booking_id FROM attendance WHERE status = 'attended'))
               AS on_roll
    FROM bookings WHERE member_id IS NOT NULL AND schedule_id IS NOT NULL GROUP BY 1, 2
), door AS (
    SELECT member_id, schedule_id, (attendance_status = 'attended') IS TRUE AS came FROM check_ins
)
SELECT member_id, schedule_id,
       CASE WHEN came AND n IS NULL THEN 'no_booking' WHEN came THEN 'not_on_roll'
            WHEN came IS NULL THEN 'no_check_in_row' ELSE 'check_in_differs' END AS issue,
       coalesce(n, 0) AS bookings
FROM booked FULL JOIN door USING (member_id, schedule_id)
WHERE (on_roll IS TRUE) <> (came IS TRUE)
