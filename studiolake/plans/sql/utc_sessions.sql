-- Every session with its start in UTC, its time slot and, where known, its class.
SELECT *,
       CASE WHEN class_time::TIME >= '06:00' AND class_time::TIME < '12:00' THEN 'morning'
            WHEN class_time::TIME >= '12:00' AND class_time::TIME < '16:30' THEN 'afternoon'
            WHEN class_time::TIME >= '16:30' AND class_time::TIME < '21:00' THEN 'evening'
            ELSE 'off_hours' END AS slot
FROM (
    SELECT s.schedule_id, s.class_id, s.trainer_id, s.capacity, s.status AS schedule_status,
           make_timestamp(epoch_us(s.scheduled_at)) AS class_time,
           c.class_id IS NOT NULL AS has_class, c.class_type, c.capacity AS class_capacity,
           coalesce(c.duration_minutes, 60) AS minutes
    FROM schedules s LEFT JOIN classes c ON c.class_id = s.class_id
)
