-- uses: revenue_page
SELECT label AS membership_tier, units AS members, total_revenue,
       revenue_per_unit AS revenue_per_user
FROM revenue_page WHERE panel = 'membership_tier'
