-- uses: utc_bookings
SELECT date_trunc('month', join_date::TIMESTAMP) AS cohort_month,
       date_trunc('month', booking_time) AS activity_month,
       count(DISTINCT member_id) AS active_members
FROM utc_bookings JOIN members USING (member_id)
WHERE booking_time IS NOT NULL
GROUP BY 1, 2
