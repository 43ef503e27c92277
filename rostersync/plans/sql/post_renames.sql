-- The outdated names of post groups.
SELECT dn, description FROM {{outdated_names}} WHERE kind = 'post'
