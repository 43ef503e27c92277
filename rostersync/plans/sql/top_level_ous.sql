-- The OUs directly under the root.
SELECT DISTINCT lower(dn) AS top_dn
FROM {{flat_entries}} JOIN {{entry_ancestors}} USING (dn)
WHERE is_ou AND levels = 1 AND ancestor = 'dc=example,dc=org'
