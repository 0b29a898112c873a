-- uses: member_features_30d
SELECT member_id,
       CASE WHEN s < 0 THEN '-' ELSE '' END
           || printf('%02d:%02d:%02d', abs(s) // 3600, abs(s) % 3600 // 60, abs(s) % 60)
           AS lead_time
FROM (SELECT member_id, avg_booking_lead_time AS s FROM member_features_30d)
