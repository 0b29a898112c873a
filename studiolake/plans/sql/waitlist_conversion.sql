-- uses: booking_outcomes
WITH queue AS (
    SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY booking_time, leaves) AS place
    FROM (SELECT *, (cancellation_time < class_time) IS TRUE AS leaves FROM booking_outcomes)
    WHERE class_time < TIMESTAMP '2024-07-01' AND schedule_status IS DISTINCT FROM 'cancelled'
      AND capacity > 0 AND booking_time < if(leaves, cancellation_time, class_time)
), entries AS (
    SELECT a.schedule_id, a.class_time, a.leaves,
           count(*) FILTER (NOT b.leaves) < a.capacity AS seat_is_free
    FROM queue a JOIN queue b ON b.schedule_id = a.schedule_id AND b.place < a.place
    GROUP BY a.booking_id, a.schedule_id, a.class_time, a.leaves, a.capacity
    HAVING count(*) FILTER (NOT b.leaves OR b.cancellation_time > a.booking_time) >= a.capacity
)
SELECT date_trunc('month', class_time)::DATE AS class_month,
       count(DISTINCT schedule_id) AS sessions, count(*) AS waitlist_entries,
       count(*) FILTER (seat_is_free AND NOT leaves) AS converted,
       count(*) FILTER (leaves) AS withdrawn,
       count(*) FILTER (NOT seat_is_free AND NOT leaves) AS unserved,
       avg((seat_is_free AND NOT leaves)::INT) AS conversion_rate
FROM entries GROUP BY 1
