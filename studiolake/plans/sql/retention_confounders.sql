-- uses: first_week_bookings
SELECT t.class_type, t.slot AS class_time_bucket, t.membership_tier, t.members,
       t.retained / t.members AS retention_rate, s.retained / s.members AS stratum_rate
FROM (
    SELECT class_type, slot, membership_tier, count(DISTINCT member_id) AS members,
           count(DISTINCT member_id) FILTER (retained_after_30d = 1) AS retained
    FROM first_week_bookings GROUP BY 1, 2, 3
) t
JOIN (
    SELECT slot, membership_tier, count(DISTINCT member_id) AS members,
           count(DISTINCT member_id) FILTER (retained_after_30d = 1) AS retained
    FROM first_week_bookings GROUP BY 1, 2
) s ON s.slot = t.slot AND s.membership_tier IS NOT DISTINCT FROM t.membership_tier
