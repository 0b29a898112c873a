-- The booking facts of the trailing 30 days.
-- uses: fact_bookings
SELECT * FROM fact_bookings WHERE booking_time >= TIMESTAMP '2024-06-01'
