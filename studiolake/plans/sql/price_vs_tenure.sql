-- uses: member_history
SELECT ((sign(cents) * ((20000 * abs(cents) + n) // (2 * n)))::BIGINT * 0.000001)::DECIMAL(9, 6)
           AS avg_session_price,
       avg(DATE '2024-07-01' - first_date) AS tenure_days
FROM member_history
JOIN (
    SELECT member_id, (sum(rate_charged) * 100)::BIGINT AS cents, count(*) AS n
    FROM trainer_sessions WHERE rate_charged IS NOT NULL GROUP BY member_id
) USING (member_id)
GROUP BY 1
