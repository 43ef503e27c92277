-- The wanted members of the department groups.
SELECT group_dn, member_dn FROM {{wanted_membership}} WHERE kind = 'department'
