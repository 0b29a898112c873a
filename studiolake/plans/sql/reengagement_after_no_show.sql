-- uses: booking_outcomes, utc_bookings
SELECT class_month, count(*) AS no_shows, count(*) FILTER (came_back) AS followed_up,
       count(DISTINCT member_id) AS members,
       count(DISTINCT member_id) FILTER (came_back) AS reengaged_members,
       count(DISTINCT member_id) FILTER (came_back) / count(DISTINCT member_id) AS reengagement_rate
FROM (
    SELECT n.member_id, date_trunc('month', n.class_time)::DATE AS class_month,
           EXISTS (
               SELECT 1 FROM utc_bookings b
               WHERE b.member_id = n.member_id AND b.booking_id <> n.booking_id
                 AND b.booking_time > n.class_time
                 AND b.booking_time <= n.class_time + INTERVAL 168 HOUR
           ) AS came_back
    FROM booking_outcomes n
    WHERE outcome = 'no_show' AND member_id IS NOT NULL AND class_time < TIMESTAMP '2024-07-01'
)
GROUP BY class_month
