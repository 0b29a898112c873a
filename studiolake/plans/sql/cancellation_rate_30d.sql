-- uses: recent_facts
SELECT member_id, avg(is_cancelled::INT) AS cancellation_rate FROM recent_facts GROUP BY member_id
