-- The distinct memberships in lower case.
SELECT DISTINCT lower(group_dn) AS group_dn, lower(member_dn) AS member_dn
FROM group_members WHERE member_dn IS NOT NULL
