-- uses: retention_by_class_type, vw_time_slot_utilization
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value)::INT AS option_position
FROM (
    SELECT 'class_type' AS filter_name, class_type AS option_value FROM retention_by_class_type
    UNION ALL
    SELECT 'class_time_bucket', class_time_bucket FROM vw_time_slot_utilization
)
