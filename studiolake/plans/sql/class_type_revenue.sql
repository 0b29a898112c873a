-- uses: revenue_page
SELECT label AS class_type, total_revenue, revenue_per_unit AS revenue_per_session
FROM revenue_page WHERE panel = 'class_type'
