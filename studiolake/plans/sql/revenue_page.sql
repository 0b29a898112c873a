SELECT panel, label, trainer_id, tenure_days, units, total::DECIMAL(28, 2) AS total_revenue,
       total::DOUBLE / units AS revenue_per_unit
FROM (
    SELECT 'membership_tier' AS panel, membership_tier AS label,
           count(DISTINCT member_id) AS units, sum(amount) AS total
    FROM payments JOIN members USING (member_id) GROUP BY membership_tier
    UNION ALL BY NAME
    SELECT 'class_type' AS panel, class_type AS label, count(*) AS units, sum(rate_charged) AS total
    FROM trainer_sessions JOIN schedules USING (schedule_id) JOIN classes USING (class_id)
    GROUP BY class_type
    UNION ALL BY NAME
    SELECT 'trainer' AS panel, trainer_id, (DATE '2024-07-01' - hire_date)::INT AS tenure_days,
           count(*) AS units, sum(rate_charged) AS total
    FROM trainer_sessions JOIN trainers USING (trainer_id) GROUP BY trainer_id, hire_date
)
