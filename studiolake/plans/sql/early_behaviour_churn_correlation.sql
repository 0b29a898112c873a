-- uses: member_features_30d, member_history
WITH features AS (
    SELECT unnest(['booking_count_30d', 'attendance_rate_30d', 'cancellation_rate_30d',
                   'late_cancel_rate_30d', 'no_show_rate_30d', 'avg_booking_lead_time']) AS feature,
           unnest(range(6)) AS place
), observed AS (
    SELECT churned, unnest(range(6)) AS place,
           unnest([booking_count_30d, attendance_rate_30d, cancellation_rate_30d,
                   late_cancel_rate_30d, no_show_rate_30d, avg_booking_lead_time]) AS x
    FROM member_features_30d JOIN member_history USING (member_id)
)
SELECT feature, count(x) AS members, avg(x) FILTER (churned) AS mean_churned,
       avg(x) FILTER (NOT churned) AS mean_not_churned,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT churned) > 1
            THEN corr(x, churned::INT) END AS correlation
FROM features LEFT JOIN (SELECT * FROM observed WHERE x IS NOT NULL) USING (place)
GROUP BY feature
