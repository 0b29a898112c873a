SELECT member_id, sum(amount)::DECIMAL(28, 2) AS total_revenue
FROM payments
WHERE make_timestamp(epoch_us(payment_date)) >= TIMESTAMP '2024-06-01'
GROUP BY 1
