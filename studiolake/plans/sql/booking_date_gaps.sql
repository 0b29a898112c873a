-- uses: utc_bookings
SELECT d + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - d - 1)::INT AS missing_days
FROM (
    SELECT d, lead(d) OVER (ORDER BY d) AS next_day
    FROM (SELECT DISTINCT booking_date AS d FROM utc_bookings WHERE booking_date IS NOT NULL)
)
WHERE next_day - d > 1
