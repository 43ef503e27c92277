-- The changes that create accounts and groups.
SELECT 1 AS phase, 'add_entry' AS op, dn, attr, val FROM {{user_entries}}
UNION ALL SELECT * FROM {{group_entry_changes}} WHERE op = 'add_entry'
