-- uses: first_week_bookings
SELECT class_type, count(*) AS members, avg(retained_after_30d) AS retention_rate_30d
FROM (SELECT DISTINCT member_id, class_type, retained_after_30d FROM first_week_bookings)
GROUP BY class_type
