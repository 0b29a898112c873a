-- uses: member_history
SELECT member_id FROM member_history WHERE last_date IS NULL OR last_date < DATE '2024-06-01'
