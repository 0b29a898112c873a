-- uses: member_history, retained_after_30d_by_member
SELECT churned,
       (last_date < DATE '2024-06-01') IS TRUE AS lapsed_30d,
       (last_date >= DATE '2024-06-01') IS NOT TRUE AS inactive_30d,
       retained_after_30d = 0 AS not_retained,
       count(*) AS members, count(*) / (SELECT count(*) FROM member_history) AS member_share
FROM member_history JOIN retained_after_30d_by_member USING (member_id)
GROUP BY 1, 2, 3, 4
