-- The target groups without a unit or without staff.
SELECT kind, group_dn AS dn, gname,
       CASE WHEN count(m.id) = 0 THEN 'unmapped'
            WHEN count(u.id) = 0 THEN 'unit_gone'
            WHEN count(u.id) FILTER (active) = 0 THEN 'unstaffed' END AS reason,
       max(leave_date) FILTER (leave_date < DATE '2020-06-15') AS last_leave_date
FROM {{target_groups}}
LEFT JOIN {{unit_logins}} m USING (kind, san)
LEFT JOIN {{units}} u USING (kind, id)
LEFT JOIN {{postings}} USING (kind, id)
GROUP BY kind, group_dn, gname
HAVING reason IS NOT NULL
