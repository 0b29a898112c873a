-- uses: utc_sessions
WITH paid AS (
    SELECT member_id, date_trunc('month', make_timestamp(epoch_us(payment_date)))::DATE AS month,
           if(payment_type = 'personal_training', 'personal_training', 'classes') AS service,
           (sum(amount) * 100)::HUGEINT AS cents
    FROM payments WHERE amount IS NOT NULL GROUP BY 1, 2, 3
), visits AS (
    SELECT member_id, date_trunc('month', class_time)::DATE AS month, 'classes' AS service,
           class_type, schedule_id
    FROM bookings JOIN utc_sessions USING (schedule_id) WHERE has_class
    UNION ALL
    SELECT member_id, date_trunc('month', session_date)::DATE, 'personal_training',
           class_type, schedule_id
    FROM trainer_sessions LEFT JOIN utc_sessions USING (schedule_id)
), used AS (
    SELECT member_id, month, service, class_type, count(*) AS n FROM visits GROUP BY 1, 2, 3, 4
), shares AS (
    SELECT *, sum(n) OVER account AS whole,
           sum(n) OVER (account ORDER BY class_type NULLS FIRST) AS so_far
    FROM paid LEFT JOIN used USING (member_id, month, service)
    WINDOW account AS (PARTITION BY member_id, month, service)
), totals AS (
    SELECT service, class_type,
           coalesce(sum(n) FILTER (class_type IS NOT NULL), 0)::BIGINT AS seats,
           (sum(coalesce(cents * so_far // whole - cents * (so_far - n) // whole, cents))
               ::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS total_revenue
    FROM shares GROUP BY 1, 2
), held AS (
    SELECT service, class_type, count(DISTINCT schedule_id) AS sessions
    FROM visits JOIN paid USING (member_id, month, service) GROUP BY 1, 2
)
SELECT service, class_type IS NOT NULL AS attributed, class_type, seats,
       coalesce(sessions, 0) AS sessions, total_revenue,
       total_revenue::DOUBLE / nullif(seats, 0) AS revenue_per_seat,
       total_revenue::DOUBLE / held.sessions AS revenue_per_session
FROM totals LEFT JOIN held USING (service, class_type)
