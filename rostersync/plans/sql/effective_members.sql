-- What each group contains, less the groups.
SELECT * FROM {{containment}} WHERE member_dn NOT IN (SELECT lower(group_dn) FROM group_members)
