-- The accounts whose name differs from HR in more than case and spaces.
SELECT DISTINCT person_id, distinguished_name AS dn, u.display_name AS old_name, p.display_name AS new_name,
       p.sn AS new_sn, lower(p.sn) <> lower(u.sn) AS surname_changed
FROM {{name_parts}} p JOIN person_san ON person_id = id JOIN ad_users u USING (san)
WHERE p.display_name <> '' AND replace(lower(p.display_name), ' ', '') <> replace(lower(u.display_name), ' ', '')
