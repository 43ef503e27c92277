-- The changes that rename and create groups.
SELECT 2 AS phase, 'replace_attr' AS op, dn, attr, new_val AS val FROM {{rename_groups}}
UNION ALL SELECT if(kind = 'post', 5, 3), 'add_entry', dn, attr, val FROM {{group_entries}}
