-- uses: utc_bookings, utc_sessions, member_history
SELECT if(class_capacity >= 20, 'High capacity (≥20)', 'Low capacity (<20)') AS capacity_bucket,
       n AS total_members, gone AS churned_members,
       ((2000 * gone + n) // (2 * n)) / 10 AS churn_rate_pct
FROM (
    SELECT class_capacity, count(DISTINCT member_id) AS n,
           count(DISTINCT member_id) FILTER (churned) AS gone
    FROM utc_bookings JOIN utc_sessions USING (schedule_id) JOIN member_history USING (member_id)
    WHERE has_class
    GROUP BY class_capacity
)
