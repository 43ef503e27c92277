-- The complete groups at or under the group OU.
SELECT display_name AS gname, san, distinguished_name AS dn, cn
FROM {{flat_entries}} e
WHERE in_group_category
  AND e.dn IN (SELECT dn FROM {{entry_ancestors}} WHERE ancestor = 'ou=groups,dc=example,dc=org')
  AND display_name || san || distinguished_name || cn IS NOT NULL
