-- uses: recent_facts, utc_sessions
SELECT if(slot = 'off_hours' OR hour(s.class_time) >= 19, 'closed', slot) AS class_time_bucket,
       count(*) AS total_bookings, count(*) FILTER (is_attended) AS attended_bookings,
       avg(is_attended::INT) AS attendance_rate
FROM recent_facts f JOIN utc_sessions s ON s.schedule_id = f.class_session_id
GROUP BY 1
