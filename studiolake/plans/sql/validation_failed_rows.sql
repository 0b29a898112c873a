-- uses: fact_bookings, fact_class_sessions
WITH failures(table_name, check_name, row_id, violations) AS (
    SELECT 'fact_bookings',
           unnest(['unique_key', 'not_null:member_id', 'not_null:class_id',
                   'booking_before_class']),
           booking_id,
           unnest([count(*) - 1, count(*) - count(member_id), count(*) - count(class_id),
                   count(*) FILTER (booking_time > class_time)])
    FROM fact_bookings GROUP BY booking_id
    UNION ALL
    SELECT 'fact_class_sessions', 'not_null:class_id', class_session_id, 1
    FROM fact_class_sessions WHERE class_id IS NULL
    UNION ALL
    SELECT 'fact_class_sessions', 'start_before_end', class_session_id, 1
    FROM fact_class_sessions WHERE start_time >= end_time
    UNION ALL
    SELECT unnest(['member_features_30d', 'member_cohort_assignments']), 'not_null:cohort_month',
           member_id, 1
    FROM members WHERE join_date IS NULL
    UNION ALL
    SELECT 'member_lifetime_summary', 'tenure_non_negative', member_id, 1
    FROM members WHERE join_date > DATE '2024-07-01'
)
SELECT * FROM failures WHERE violations > 0
