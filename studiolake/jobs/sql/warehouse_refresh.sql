-- uses: warehouse_checks
SELECT *, CASE WHEN loaded THEN built_rows END AS stored_rows
FROM (
    SELECT *, sum(failed_checks) OVER () = 0 AS loaded
    FROM (
        SELECT table_name, built_rows, count(*) FILTER (violations > 0) AS failed_checks
        FROM (SELECT *, unnest(map_values(checks)) AS violations FROM warehouse_checks)
        GROUP BY 1, 2
    )
)
