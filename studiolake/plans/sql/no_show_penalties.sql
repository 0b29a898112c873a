-- uses: booking_outcomes
WITH missed AS (
    SELECT booking_id, member_id, class_time FROM booking_outcomes
    WHERE outcome = 'no_show' AND class_time < TIMESTAMP '2024-07-01'
      AND schedule_status IS DISTINCT FROM 'cancelled'
)
SELECT a.booking_id, a.member_id, a.class_time, count(*) AS no_shows_30d
FROM missed a
JOIN missed b ON b.member_id = a.member_id
    AND b.class_time > a.class_time - INTERVAL 720 HOUR AND b.class_time <= a.class_time
GROUP BY 1, 2, 3
HAVING count(*) >= 3
