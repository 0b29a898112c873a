-- uses: member_features_30d
SELECT cohort_month, count(*) AS members, count(avg_booking_lead_time) AS members_with_lead_time,
       avg(avg_booking_lead_time) / 3600 AS avg_lead_hours
FROM member_features_30d GROUP BY 1
