-- uses: fact_bookings
SELECT class_id, count(*) AS bookings FROM fact_bookings WHERE status = 'attended' GROUP BY 1
