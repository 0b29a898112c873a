-- uses: utc_sessions
SELECT class_id, trainer_id, class_time AS scheduled_at, min(schedule_id) AS first_schedule_id,
       count(*) AS copies
FROM utc_sessions
WHERE class_id IS NOT NULL AND trainer_id IS NOT NULL AND class_time IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
