-- uses: utc_sessions
SELECT trainer_id, sum(minutes) FILTER (class_time IS NOT NULL) / 60 AS booked_hours
FROM utc_sessions GROUP BY trainer_id
