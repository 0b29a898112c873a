-- uses: churn_implication, price_vs_tenure
SELECT panel, member_id, avg_session_price, value
FROM (
    SELECT member_id, unnest(['no_show_rate', 'late_cancellation_rate']) AS panel,
           unnest([no_show_rate, late_cancellation_rate]) AS value
    FROM churn_implication
    UNION ALL BY NAME
    SELECT 'price_vs_tenure' AS panel, avg_session_price, tenure_days AS value FROM price_vs_tenure
)
