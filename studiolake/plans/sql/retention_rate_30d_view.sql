-- uses: member_history
SELECT stayed / nullif(everyone, 0) AS retention_rate_30d, stayed AS retained_members,
       everyone AS total_members
FROM (
    SELECT count(*) FILTER (last_date - join_date >= 30) AS stayed, count(*) AS everyone
    FROM member_history
)
