-- uses: cohort_activity
SELECT g.cohort AS cohort_month, g.age::INT AS months_since_signup, g.cohort_size,
       coalesce(a.active_members, 0) AS active_members,
       coalesce(a.active_members, 0) / g.cohort_size AS retention_rate
FROM (
    SELECT *, unnest(range(date_diff('month', cohort, DATE '2024-07-01') + 1)) AS age
    FROM (
        SELECT date_trunc('month', join_date)::DATE AS cohort, count(*) AS cohort_size
        FROM members WHERE join_date < DATE '2024-08-01' GROUP BY 1
    )
) g
LEFT JOIN cohort_activity a
    ON a.cohort_month = g.cohort AND date_diff('month', a.cohort_month, a.activity_month) = g.age
