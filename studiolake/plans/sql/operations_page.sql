-- uses: vw_time_attendance_rate, vw_average_utilization
SELECT 'utilization' AS panel, * FROM vw_average_utilization
UNION ALL
SELECT 'attendance', *, NULL FROM vw_time_attendance_rate
