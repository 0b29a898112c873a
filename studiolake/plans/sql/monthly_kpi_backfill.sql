-- uses: utc_bookings, fact_bookings
WITH dates AS (
    SELECT (DATE '2023-02-01' + to_months(i::INT))::DATE AS as_of_date FROM range(18) t(i)
), stayers AS (
    SELECT member_id, min(booking_date) AS stayed_on
    FROM utc_bookings JOIN members USING (member_id)
    WHERE booking_date - join_date BETWEEN 30 AND 59
    GROUP BY member_id
), retention AS (
    SELECT as_of_date, count(*) AS seen, count(*) FILTER (stayed_on < as_of_date) AS stayed
    FROM dates JOIN members ON join_date < as_of_date LEFT JOIN stayers USING (member_id)
    GROUP BY as_of_date
), behaviour AS (
    SELECT as_of_date, count(*) AS active, avg(missed) AS avg_no_show, avg(late) AS avg_late_cancel
    FROM (
        SELECT as_of_date, avg(is_no_show::INT) AS missed, avg(is_late_cancel::INT) AS late
        FROM dates JOIN fact_bookings ON as_of_date - booking_time::DATE BETWEEN 1 AND 30
        WHERE member_id IS NOT NULL
        GROUP BY as_of_date, member_id
    )
    GROUP BY as_of_date
)
SELECT as_of_date, coalesce(seen, 0) AS members, stayed / seen AS retention_rate,
       coalesce(active, 0) AS active_members, avg_no_show, avg_late_cancel
FROM dates LEFT JOIN retention USING (as_of_date) LEFT JOIN behaviour USING (as_of_date)
