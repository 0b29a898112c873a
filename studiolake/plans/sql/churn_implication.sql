-- uses: recent_facts
SELECT member_id, n AS total_bookings, came AS total_attendance, gave_up AS total_cancellations,
       timed - late AS early_cancellations, late AS late_cancellations,
       (n - came - gave_up) / n AS no_show_rate,
       (DATE '2024-07-01' - earliest)::INT AS tenure_days,
       least(n, 8) / 8 AS booking_frequency_score,
       CASE WHEN n > timed THEN came / (n - timed) END AS attendance_consistency,
       late / n AS late_cancellation_rate
FROM (
    SELECT member_id, count(*) AS n, count(*) FILTER (is_attended) AS came,
           count(cancellation_time) AS gave_up, count(class_time - cancellation_time) AS timed,
           count(*) FILTER (is_late_cancel) AS late, min(booking_time::DATE) AS earliest
    FROM recent_facts GROUP BY member_id
)
