-- Bookings with their time and date in UTC, whatever the connection's time zone.
SELECT booking_id, member_id, schedule_id,
       make_timestamp(epoch_us(booked_at)) AS booking_time,
       make_timestamp(epoch_us(booked_at))::DATE AS booking_date
FROM bookings
