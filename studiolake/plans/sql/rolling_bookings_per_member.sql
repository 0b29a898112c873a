-- uses: fact_bookings
SELECT activity_date, n AS rolling_bookings, people AS rolling_members,
       ((200 * n + people) // nullif(2 * people, 0)) / 100 AS avg_bookings_per_member_30d
FROM (
    SELECT booking_time::DATE + age::INT AS activity_date, count(*) AS n,
           count(DISTINCT member_id) AS people
    FROM (SELECT member_id, booking_time, unnest(range(30)) AS age FROM fact_bookings)
    GROUP BY 1
)
WHERE activity_date IN (SELECT booking_time::DATE FROM fact_bookings)
