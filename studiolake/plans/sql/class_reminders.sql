-- uses: booking_outcomes
SELECT member_id, schedule_id, hours_before, send_at, count(*) AS open_bookings
FROM (
    SELECT *, class_time - to_hours(hours_before) AS send_at
    FROM (SELECT *, unnest([24, 2]) AS hours_before FROM booking_outcomes)
)
WHERE member_id IS NOT NULL AND schedule_status IS DISTINCT FROM 'cancelled'
  AND booking_time <= send_at AND (cancellation_time IS NULL OR cancellation_time > send_at)
GROUP BY 1, 2, 3, 4
