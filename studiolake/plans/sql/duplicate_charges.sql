SELECT member_id, make_timestamp(epoch_us(payment_date))::DATE AS payment_day, amount,
       min(payment_id) AS first_payment_id, count(*) AS copies,
       (sum(amount) - amount)::DECIMAL(28, 2) AS excess_amount
FROM payments
WHERE payment_type = 'membership' AND amount > 0
  AND member_id IS NOT NULL AND payment_date IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
