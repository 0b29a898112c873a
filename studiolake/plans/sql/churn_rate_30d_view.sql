-- uses: utc_bookings
SELECT count(*) / (SELECT nullif(count(*), 0) FROM members) AS churn_rate_30d
FROM (
    SELECT member_id FROM utc_bookings WHERE member_id IS NOT NULL
    GROUP BY member_id HAVING max(booking_date) < DATE '2024-06-01'
)
