-- uses: utc_sessions
SELECT date_trunc('month', class_time)::DATE AS class_month, count(*) AS waitlist_entries,
       count(confirmed_at) AS confirmed,
       count(withdrawn_at) FILTER (confirmed_at IS NULL) AS withdrawn,
       count(*) FILTER (confirmed_at IS NULL AND withdrawn_at IS NULL) AS unserved,
       avg((confirmed_at IS NOT NULL)::INT) AS conversion_rate
FROM waitlist JOIN utc_sessions USING (schedule_id)
WHERE class_time < TIMESTAMP '2024-07-01' AND schedule_status IS DISTINCT FROM 'cancelled'
GROUP BY 1
