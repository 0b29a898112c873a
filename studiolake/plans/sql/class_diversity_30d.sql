-- uses: utc_bookings, utc_sessions
SELECT member_id, count(DISTINCT class_type) AS class_types
FROM utc_bookings JOIN utc_sessions USING (schedule_id)
WHERE has_class AND booking_date >= DATE '2024-06-01'
GROUP BY member_id
