-- uses: utc_sessions
WITH held AS (
    SELECT class_time::DATE AS date, slot, class_type, schedule_id FROM utc_sessions
    WHERE class_time IS NOT NULL AND schedule_status IS DISTINCT FROM 'cancelled'
)
SELECT date, slot AS class_time_bucket, count(schedule_id) AS other_sessions
FROM (
    SELECT date, unnest(['morning', 'afternoon', 'evening']) AS slot FROM held
    EXCEPT
    SELECT date, slot FROM held WHERE class_type = 'flexibility'
)
LEFT JOIN held USING (date, slot)
GROUP BY 1, 2
