-- The accounts of the active staff of each unit that HR knows, with the login of its group.
SELECT DISTINCT kind, id, logins.san, distinguished_name AS member_dn
FROM {{postings}} JOIN {{units}} USING (kind, id) JOIN person_san USING (person_id) JOIN ad_users USING (san)
LEFT JOIN {{unit_logins}} logins USING (kind, id)
WHERE active
