SELECT cancellation_type, notice, count(*) AS records,
       (cancellation_type = 'early' AND notice = 'late'
           OR cancellation_type = 'late' AND notice = 'early') IS TRUE AS conflicting
FROM (
    SELECT cancellation_type, (epoch_us(scheduled_at) - epoch_us(cancelled_at)) AS ahead,
           CASE WHEN ahead >= 86400000000 THEN 'early' WHEN ahead IS NOT NULL THEN 'late' END
               AS notice
    FROM cancellations LEFT JOIN bookings USING (booking_id) LEFT JOIN schedules USING (schedule_id)
)
GROUP BY 1, 2
