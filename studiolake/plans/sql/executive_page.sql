-- uses: executive_kpis, churn_implication, retention_by_class_type
SELECT panel, class_type, member_id, value
FROM (
    SELECT unnest(['retention_rate', 'churn_rate', 'avg_no_show', 'avg_late_cancel']) AS panel,
           unnest([retention_rate, churn_rate, avg_no_show, avg_late_cancel]) AS value
    FROM executive_kpis
    UNION ALL BY NAME
    SELECT member_id, unnest(['no_show_rate', 'attendance_consistency']) AS panel,
           unnest([no_show_rate, attendance_consistency]) AS value
    FROM churn_implication
    UNION ALL BY NAME
    SELECT 'retention_by_class_type' AS panel, class_type, retention_rate_30d AS value
    FROM retention_by_class_type
)
