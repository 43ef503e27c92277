-- The target groups that have a group entry, in lower case.
SELECT DISTINCT kind, lower(group_dn) AS group_dn
FROM {{target_groups}}
WHERE lower(group_dn) IN (SELECT lower(dn) FROM {{flat_entries}} WHERE is_group)
