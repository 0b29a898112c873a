-- Bookings of known classes in a member's first week, with the member's retention flag.
-- uses: utc_bookings, utc_sessions, retained_after_30d_by_member
SELECT member_id, membership_tier, class_type, slot, retained_after_30d
FROM utc_bookings
JOIN members USING (member_id)
JOIN utc_sessions USING (schedule_id)
JOIN retained_after_30d_by_member USING (member_id)
WHERE has_class AND booking_date - join_date BETWEEN 0 AND 6
