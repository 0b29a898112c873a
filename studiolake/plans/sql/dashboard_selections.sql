-- uses: recent_facts, utc_sessions, executive_kpis
WITH described AS (
    SELECT f.*, s.class_type, s.slot
    FROM recent_facts f LEFT JOIN utc_sessions s ON s.schedule_id = f.class_session_id
), passing AS (
    SELECT NULL AS class_filter, NULL AS slot_filter, * FROM described
    UNION ALL SELECT class_type, NULL, * FROM described WHERE class_type IS NOT NULL
    UNION ALL SELECT NULL, slot, * FROM described WHERE slot IS NOT NULL
    UNION ALL SELECT class_type, slot, * FROM described WHERE class_type IS NOT NULL
), by_member AS (
    SELECT class_filter, slot_filter, count(*) AS facts,
           avg(is_no_show::INT) AS no_show, avg(is_late_cancel::INT) AS late
    FROM passing GROUP BY class_filter, slot_filter, member_id
    UNION ALL SELECT NULL, NULL, 0, NULL, NULL
)
SELECT class_filter, slot_filter, sum(facts)::BIGINT AS total_bookings, count(no_show) AS members,
       (SELECT retention_rate FROM executive_kpis) AS retention_rate,
       (SELECT churn_rate FROM executive_kpis) AS churn_rate,
       avg(no_show) AS avg_no_show, avg(late) AS avg_late_cancel
FROM by_member GROUP BY 1, 2
