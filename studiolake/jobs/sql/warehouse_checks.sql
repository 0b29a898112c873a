-- Per warehouse table, its row count and a map from check name to violations.
-- uses: dim_members, dim_classes, dim_trainers, dim_time
-- uses: fact_bookings, fact_activity_daily, fact_class_sessions, fact_member_activity_windowed
-- uses: member_features_30d, member_lifetime_summary
-- uses: member_engagement_features, member_cohort_assignments
SELECT 'dim_members' AS table_name, count(*) AS built_rows, MAP {
    'unique_key': count(*) - count(DISTINCT [member_id]),
    'not_null:member_id': count(*) - count(member_id),
    'churn_date_consistent': count(churn_date) FILTER (NOT churned)
} AS checks FROM dim_members
UNION ALL SELECT 'dim_classes', count(*), MAP {
    'unique_key': count(*) - count(DISTINCT [class_id]),
    'not_null:class_id': count(*) - count(class_id)
} FROM dim_classes
UNION ALL SELECT 'dim_trainers', count(*), MAP {
    'unique_key': count(*) - count(DISTINCT [trainer_id]),
    'not_null:trainer_id': count(*) - count(trainer_id)
} FROM dim_trainers
UNION ALL SELECT 'dim_time', count(*), MAP {
    'unique_key': count(*) - count(DISTINCT [date]),
    'not_null:date': count(*) - count(date),
    'date_gaps': count(*) FILTER (date - previous <> 1)
} FROM (SELECT date, lag(date) OVER (ORDER BY date) AS previous FROM dim_time)
UNION ALL SELECT 'fact_bookings', count(*), MAP {
    'unique_key': count(*) - count(DISTINCT [booking_id]),
    'not_null:booking_id': count(*) - count(booking_id),
    'not_null:member_id': count(*) - count(member_id),
    'not_null:class_id': count(*) - count(class_id),
    'booking_before_class': count(*) FILTER (booking_time > class_time),
    'status_domain': count(*) - count(*) FILTER (status IN ('attended', 'cancelled', 'no_show')),
    'flags_exclusive': count(*) FILTER (is_attended AND is_cancelled),
    'late_implies_cancelled': count(*) FILTER (is_late_cancel AND NOT is_cancelled)
} FROM fact_bookings
UNION ALL SELECT 'fact_activity_daily', count(*), MAP {
    'unique_key': count(*) - count(DISTINCT (date, member_id)),
    'not_null:date': count(*) - count(date),
    'not_null:member_id': count(*) - count(member_id),
    'range:attendance_rate': count(*) FILTER (attendance_rate NOT BETWEEN 0 AND 1),
    'components_sum': count(*) FILTER ((bookings = attended + cancelled + no_show) IS NOT TRUE)
} FROM fact_activity_daily
UNION ALL SELECT 'fact_class_sessions', count(*), MAP {
    'unique_key': count(*) - count(DISTINCT [class_session_id]),
    'not_null:class_session_id': count(*) - count(class_session_id),
    'not_null:class_id': count(*) - count(class_id),
    'range:fill_rate': count(*) FILTER (fill_rate NOT BETWEEN 0 AND 1),
    'start_before_end': count(*) FILTER (start_time >= end_time)
} FROM fact_class_sessions
UNION ALL SELECT 'fact_member_activity_windowed', count(*), MAP {
    'unique_key': count(*) - count(DISTINCT (member_id, window_start, window_type)),
    'not_null:member_id': count(*) - count(member_id),
    'not_null:window_start': count(*) - count(window_start),
    'range:attendance_rate': count(*) FILTER (attendance_rate NOT BETWEEN 0 AND 1)
} FROM fact_member_activity_windowed
UNION ALL SELECT 'member_features_30d', count(*), MAP {
    'unique_key': count(*) - count(DISTINCT [member_id]),
    'not_null:member_id': count(*) - count(member_id),
    'not_null:cohort_month': count(*) - count(cohort_month),
    'range:attendance_rate_30d': count(*) FILTER (attendance_rate_30d NOT BETWEEN 0 AND 1),
    'range:cancellation_rate_30d': count(*) FILTER (cancellation_rate_30d NOT BETWEEN 0 AND 1),
    'range:late_cancel_rate_30d': count(*) FILTER (late_cancel_rate_30d NOT BETWEEN 0 AND 1),
    'range:no_show_rate_30d': count(*) FILTER (no_show_rate_30d NOT BETWEEN 0 AND 1)
} FROM member_features_30d
UNION ALL SELECT 'member_lifetime_summary', count(*), MAP {
    'unique_key': count(*) - count(DISTINCT [member_id]),
    'not_null:member_id': count(*) - count(member_id),
    'range:attendance_rate': count(*) FILTER (attendance_rate NOT BETWEEN 0 AND 1),
    'range:cancellation_rate': count(*) FILTER (cancellation_rate NOT BETWEEN 0 AND 1),
    'range:no_show_rate': count(*) FILTER (no_show_rate NOT BETWEEN 0 AND 1),
    'tenure_non_negative': count(*) FILTER (tenure_days < 0)
} FROM member_lifetime_summary
UNION ALL SELECT 'member_engagement_features', count(*), MAP {
    'unique_key': count(*) - count(DISTINCT [member_id]),
    'not_null:member_id': count(*) - count(member_id),
    'range:booking_frequency_score': count(*) FILTER (booking_frequency_score NOT BETWEEN 0 AND 1),
    'range:attendance_consistency_score':
        count(*) FILTER (attendance_consistency_score NOT BETWEEN 0 AND 1),
    'range:late_cancel_rate': count(*) FILTER (late_cancel_rate NOT BETWEEN 0 AND 1),
    'range:no_show_rate': count(*) FILTER (no_show_rate NOT BETWEEN 0 AND 1)
} FROM member_engagement_features
UNION ALL SELECT 'member_cohort_assignments', count(*), MAP {
    'unique_key': count(*) - count(DISTINCT [member_id]),
    'not_null:member_id': count(*) - count(member_id),
    'not_null:cohort_month': count(*) - count(cohort_month)
} FROM member_cohort_assignments
