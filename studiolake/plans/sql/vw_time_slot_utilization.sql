-- uses: recent_facts, fact_class_sessions, utc_sessions
SELECT slot AS class_time_bucket, n AS total_bookings, came AS attended_bookings,
       ((20000 * came + n) // (2 * n)) / 10000 AS attendance_rate,
       ((2 * points + n) // (2 * n)) / 100 AS avg_fill_rate
FROM (
    SELECT slot, count(*) AS n, count(*) FILTER (is_attended) AS came,
           sum(round(fill_rate * 100)::BIGINT) AS points
    FROM recent_facts
    JOIN fact_class_sessions USING (class_session_id)
    JOIN utc_sessions ON schedule_id = class_session_id
    GROUP BY slot
)
