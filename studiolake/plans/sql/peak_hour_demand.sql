-- uses: fact_class_sessions
SELECT hour(start_time)::INT AS hour_of_day, count(*) AS sessions,
       count(*) FILTER (fill_rate > 0.855) AS peak_sessions,
       100 * avg((fill_rate > 0.855)::INT) AS peak_pct
FROM fact_class_sessions WHERE start_time IS NOT NULL GROUP BY 1
