-- Every member with their first and last booking date and their churn flag.
-- uses: utc_bookings
SELECT m.*, b.first_date, b.last_date,
       coalesce(m.is_active IS NOT TRUE AND b.last_date <= DATE '2024-05-02', false) AS churned
FROM members m
LEFT JOIN (
    SELECT member_id, min(booking_date) AS first_date, max(booking_date) AS last_date
    FROM utc_bookings GROUP BY member_id
) b ON b.member_id = m.member_id
