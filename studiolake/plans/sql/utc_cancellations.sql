-- Cancellations with their time in UTC.
SELECT booking_id, make_timestamp(epoch_us(cancelled_at)) AS cancellation_time
FROM cancellations
