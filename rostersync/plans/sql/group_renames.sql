-- The outdated group names.
SELECT dn, description FROM {{outdated_names}}
