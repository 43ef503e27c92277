-- The groups whose name differs from HR in more than case and spaces, with the kind of unit.
SELECT kind, dn, description
FROM {{units}} JOIN {{unit_logins}} USING (kind, id) JOIN ad_groups USING (san)
WHERE replace(lower(description), ' ', '') <> replace(lower(gname), ' ', '')
