-- The present members of the target groups.
SELECT kind, group_dn, member_dn FROM {{live_targets}} JOIN {{member_pairs}} USING (group_dn)
