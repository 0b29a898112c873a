WITH paid AS (
    SELECT s.session_id, s.member_id, s.trainer_id, s.rate_charged,
           count(p.payment_id) AS payments,
           coalesce(sum(p.amount), 0)::DECIMAL(28, 2) AS paid_amount
    FROM trainer_sessions s
    LEFT JOIN payment_links l USING (session_id)
    LEFT JOIN payments p ON p.payment_id = l.payment_id
    GROUP BY 1, 2, 3, 4
)
SELECT *, (rate_charged - paid_amount)::DECIMAL(28, 2) AS balance,
       CASE WHEN rate_charged IS NULL THEN 'unpriced'
            WHEN rate_charged < paid_amount THEN 'overpaid'
            WHEN payments = 0 THEN 'unpaid'
            ELSE 'underpaid' END AS finding
FROM paid WHERE rate_charged IS DISTINCT FROM paid_amount
