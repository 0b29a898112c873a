-- uses: recent_facts
SELECT member_id, avg(is_no_show::INT) AS no_show_rate FROM recent_facts GROUP BY member_id
