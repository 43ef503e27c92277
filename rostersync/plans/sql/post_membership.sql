-- The wanted members of the post groups.
SELECT group_dn, member_dn FROM {{wanted_membership}} WHERE kind = 'post'
