-- The group change set.
SELECT * FROM {{group_entry_changes}} UNION SELECT * FROM {{member_value_changes}}
