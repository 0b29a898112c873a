-- uses: fact_class_sessions
SELECT trainer_id, count(*) AS sessions, avg(points) / 100 AS avg_fill_rate,
       any_value(all_points / all_sessions / 100) AS overall_fill_rate,
       avg((points * all_sessions > all_points)::INT) AS share_above_overall
FROM (
    SELECT *, sum(points) OVER () AS all_points, count(*) OVER () AS all_sessions
    FROM (SELECT trainer_id, round(fill_rate * 100)::BIGINT AS points FROM fact_class_sessions)
)
WHERE trainer_id IS NOT NULL
GROUP BY trainer_id
