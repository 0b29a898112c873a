-- uses: warehouse_checks
SELECT *, violations = 0 AS passed
FROM (
    SELECT table_name, unnest(map_keys(checks)) AS check_name,
           unnest(map_values(checks)) AS violations
    FROM warehouse_checks
)
