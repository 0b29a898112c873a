-- uses: member_history
SELECT member_id, last_date AS last_booking_date,
       (DATE '2024-07-01' - last_date)::INT AS days_since_last_booking
FROM member_history
