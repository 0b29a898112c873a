-- uses: member_history
SELECT CASE WHEN paid >= 75 * n THEN 'high' WHEN paid >= 25 * n THEN 'medium' ELSE 'low' END
           AS price_tier,
       count(*) AS members, count(*) FILTER (churned) AS churned_members,
       avg(DATE '2024-07-01' - first_date) AS avg_tenure_days
FROM member_history
JOIN (
    SELECT member_id, sum(rate_charged) AS paid, count(*) AS n
    FROM trainer_sessions WHERE rate_charged IS NOT NULL GROUP BY member_id
) USING (member_id)
GROUP BY 1
