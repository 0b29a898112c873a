SELECT member_id, sum(amount)::DECIMAL(28, 2) AS total_revenue FROM payments GROUP BY 1
