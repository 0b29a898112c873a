-- uses: churn_implication
SELECT breakdown,
       CASE WHEN breakdown LIKE 'tier%' THEN tier END AS membership_tier,
       CASE WHEN breakdown LIKE '%cohort' THEN cohort END AS cohort_month,
       count(*) AS members, avg(no_show_rate) AS avg_no_show_rate,
       avg(attendance_consistency) AS avg_attendance_consistency
FROM (
    SELECT membership_tier AS tier, date_trunc('month', join_date)::DATE AS cohort, no_show_rate,
           attendance_consistency, unnest(['tier_cohort', 'tier', 'cohort', 'all']) AS breakdown
    FROM churn_implication JOIN members USING (member_id)
)
GROUP BY 1, 2, 3
