-- uses: booking_outcomes, member_history
WITH tiers AS (
    SELECT member_id, if(class_capacity >= 20, 'high', 'low') AS capacity_tier,
           count(*) FILTER (outcome = 'attended') AS visits
    FROM booking_outcomes WHERE has_class GROUP BY 1, 2
), belonging AS (
    SELECT 'booked' AS basis, * FROM tiers
    UNION ALL
    SELECT 'mostly_attended', * FROM tiers
    QUALIFY 2 * visits > sum(visits) OVER (PARTITION BY member_id)
)
SELECT basis, capacity_tier, count(*) AS total_members,
       count(*) FILTER (churned) AS churned_members,
       ((2000 * count(*) FILTER (churned) + count(*)) // (2 * count(*))) / 10 AS churn_rate_pct
FROM belonging JOIN member_history USING (member_id)
GROUP BY 1, 2
