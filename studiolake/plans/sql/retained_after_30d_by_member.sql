-- uses: utc_bookings
SELECT m.member_id,
       EXISTS (
           SELECT 1 FROM utc_bookings b
           WHERE b.member_id = m.member_id AND b.booking_date - m.join_date BETWEEN 30 AND 59
       )::INT AS retained_after_30d
FROM members m
