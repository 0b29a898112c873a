-- uses: churn_implication, retained_after_30d_by_member, class_type_retention_association
-- uses: class_type_revenue, vw_trainer_price_churn_features, vw_capacity_churn_rates
-- uses: vw_time_slot_utilization, vw_time_attendance_rate, vw_average_utilization
-- uses: vw_membership_per_capita_revenue, vw_tenure_influence
WITH published(view_name, row_count, column_count) AS (
    SELECT 'churn_implication', count(*), 11 FROM churn_implication
    UNION ALL SELECT 'retained_after_30d_by_member', count(*), 2 FROM retained_after_30d_by_member
    UNION ALL
    SELECT 'class_type_retention_association', count(*), 3 FROM class_type_retention_association
    UNION ALL SELECT 'class_type_revenue', count(*), 3 FROM class_type_revenue
    UNION ALL
    SELECT 'vw_trainer_price_churn_features', count(*), 10 FROM vw_trainer_price_churn_features
    UNION ALL SELECT 'vw_capacity_churn_rates', count(*), 4 FROM vw_capacity_churn_rates
    UNION ALL SELECT 'vw_time_slot_utilization', count(*), 5 FROM vw_time_slot_utilization
    UNION ALL SELECT 'vw_time_attendance_rate', count(*), 4 FROM vw_time_attendance_rate
    UNION ALL SELECT 'vw_average_utilization', count(*), 5 FROM vw_average_utilization
    UNION ALL
    SELECT 'vw_membership_per_capita_revenue', count(*), 4 FROM vw_membership_per_capita_revenue
    UNION ALL SELECT 'vw_tenure_influence', count(*), 2 FROM vw_tenure_influence
)
SELECT * FROM published
UNION ALL
SELECT * REPLACE ('vw_' || view_name AS view_name)
FROM published WHERE NOT starts_with(view_name, 'vw_')
