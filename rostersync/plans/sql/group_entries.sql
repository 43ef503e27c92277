-- The entries of the created groups.
SELECT kind, id, dn,
       unnest(['samaccountname', 'cn', 'name', 'displayname', 'description', 'objectclass', 'objectclass']) AS attr,
       unnest([san, san, san, display_name, display_name, 'top', 'group']) AS val
FROM {{provision_groups}}
WHERE outcome = 'created'
