-- uses: member_history, fact_bookings
SELECT member_id, churned, mean_price AS avg_session_price, low / lessons AS pct_low_price,
       medium / lessons AS pct_medium_price, (lessons - low - medium) / lessons AS pct_high_price,
       lessons AS total_sessions, n AS total_bookings, came / n AS attendance_rate,
       (DATE '2024-07-01' - first_date)::INT AS tenure_days
FROM member_history
LEFT JOIN (
    SELECT member_id, count(*) AS lessons, avg(rate_charged)::DOUBLE AS mean_price,
           count(*) FILTER (rate_charged < 25) AS low,
           count(*) FILTER (rate_charged >= 25 AND rate_charged < 75) AS medium
    FROM trainer_sessions GROUP BY member_id
) USING (member_id)
LEFT JOIN (
    SELECT member_id, count(*) AS n, count(*) FILTER (is_attended) AS came
    FROM fact_bookings GROUP BY member_id
) USING (member_id)
