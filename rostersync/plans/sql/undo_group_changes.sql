-- The reverse of the group change set.
SELECT 5 AS undo_phase, if(old_val IS NULL, 'delete_attr', 'replace_attr') AS op, dn, attr, old_val AS val
FROM {{rename_groups}}
UNION SELECT 7 - phase, if(op = 'add_value', 'delete_value', 'add_value'), dn, attr, val FROM {{member_value_changes}}
UNION SELECT 7 - phase, 'delete_entry', dn, NULL, NULL FROM {{group_entry_changes}} WHERE op = 'add_entry'
