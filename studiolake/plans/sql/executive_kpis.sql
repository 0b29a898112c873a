-- uses: retained_after_30d_by_member, churn_implication
SELECT avg(retained_after_30d) AS retention_rate, 1 - avg(retained_after_30d) AS churn_rate,
       (SELECT avg(no_show_rate) FROM churn_implication) AS avg_no_show,
       (SELECT avg(late_cancellation_rate) FROM churn_implication) AS avg_late_cancel
FROM retained_after_30d_by_member
