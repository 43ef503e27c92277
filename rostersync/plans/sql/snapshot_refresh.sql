-- Both fresh snapshots as one table.
SELECT 'ad_users' AS table_name, distinguished_name AS dn, uname AS entry_name,
       san, cn, mail, display_name, given_name, sn, upn
FROM {{user_snapshot}}
UNION ALL BY NAME
SELECT 'ad_groups' AS table_name, dn, gname AS entry_name, san, cn FROM {{group_snapshot}}
