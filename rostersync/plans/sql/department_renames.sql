-- The outdated names of department groups.
SELECT dn, description FROM {{outdated_names}} WHERE kind = 'department'
