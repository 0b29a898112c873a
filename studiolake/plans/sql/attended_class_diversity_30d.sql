-- uses: booking_outcomes
SELECT member_id, count(booking_id) AS attended_bookings, count(DISTINCT class_type) AS class_types
FROM members
LEFT JOIN (
    SELECT * FROM booking_outcomes
    WHERE has_class AND outcome = 'attended' AND booking_date >= DATE '2024-06-01'
) USING (member_id)
GROUP BY member_id
