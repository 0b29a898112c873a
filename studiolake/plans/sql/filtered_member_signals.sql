-- uses: recent_facts, utc_sessions
SELECT class_filter, slot_filter, member_id, count(*) AS total_bookings,
       avg(is_no_show::INT) AS no_show_rate, avg(is_late_cancel::INT) AS late_cancellation_rate
FROM (
    SELECT f.*, s.class_type, s.slot,
           unnest([NULL, 'strength', NULL, 'strength']) AS class_filter,
           unnest([NULL, NULL, 'evening', 'evening']) AS slot_filter
    FROM recent_facts f LEFT JOIN utc_sessions s ON s.schedule_id = f.class_session_id
)
WHERE (class_filter IS NULL OR class_type = class_filter)
  AND (slot_filter IS NULL OR slot = slot_filter)
GROUP BY 1, 2, 3
