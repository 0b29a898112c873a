SELECT member_id, phone FROM members
WHERE NOT regexp_full_match(phone, '[0-9]{3}-[0-9]{3}-[0-9]{4}')
