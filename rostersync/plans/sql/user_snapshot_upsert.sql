-- The logins that changed since the stored snapshot.
SELECT login, CASE WHEN o IS NULL THEN 'insert' WHEN n IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       nullif(concat_ws(',',
           if(o.uname <> n.uname, 'uname', NULL), if(o.san <> n.san, 'san', NULL), if(o.mail <> n.mail, 'mail', NULL),
           if(o.cn <> n.cn, 'cn', NULL), if(o.display_name <> n.display_name, 'display_name', NULL),
           if(o.given_name <> n.given_name, 'given_name', NULL), if(o.sn <> n.sn, 'sn', NULL),
           if(o.upn <> n.upn, 'upn', NULL), if(o.distinguished_name <> n.distinguished_name, 'distinguished_name', NULL)
       ), '') AS changed_columns,
       o.distinguished_name AS old_dn, n.distinguished_name AS new_dn
FROM {{users_by_login}}
WHERE o IS DISTINCT FROM n
