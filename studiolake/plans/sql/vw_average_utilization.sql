-- uses: vw_time_slot_utilization
SELECT * FROM vw_time_slot_utilization WHERE class_time_bucket <> 'off_hours'
