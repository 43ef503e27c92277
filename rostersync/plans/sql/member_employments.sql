-- Every employment that ties an account to a target group.
SELECT kind, group_dn, u.distinguished_name AS member_dn, recept_date, leave_date, active
FROM {{target_groups}}
JOIN {{unit_logins}} USING (kind, san)
JOIN {{units}} USING (kind, id)
JOIN {{postings}} USING (kind, id)
JOIN person_san m USING (person_id)
JOIN ad_users u ON u.san = m.san
