-- The wanted members of all target groups, sorted.
SELECT * FROM {{wanted_membership}} ORDER BY group_dn, member_dn NULLS LAST
