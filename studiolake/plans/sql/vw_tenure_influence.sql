-- uses: revenue_page
SELECT tenure_days, total_revenue FROM revenue_page WHERE panel = 'trainer'
