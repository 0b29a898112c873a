-- uses: booking_outcomes
SELECT *, (no_shows + late_cancellations) / bookings AS wasted_rate
FROM (
    SELECT class_type, slot AS class_time_bucket, count(*) AS bookings,
           count(*) FILTER (outcome = 'no_show') AS no_shows,
           count(*) FILTER (cancellation_time > class_time - INTERVAL 24 HOUR) AS late_cancellations
    FROM booking_outcomes WHERE class_time < TIMESTAMP '2024-07-01' GROUP BY 1, 2
)
