-- Every value and member of the export, under its lower-case DN.
SELECT lower(dn) AS dn, attr, val FROM {{entry_values}}
UNION SELECT group_dn, 'member', member_dn FROM {{member_pairs}}
