-- One row per entry: its classes and the first values of its attributes.
SELECT dn,
       count(*) FILTER (attr = 'objectclass' AND lower(val) = 'user') > 0 AS is_user,
       count(*) FILTER (attr = 'objectclass' AND lower(val) = 'computer') > 0 AS is_computer,
       count(*) FILTER (attr = 'objectclass' AND lower(val) = 'group') > 0 AS is_group,
       count(*) FILTER (attr = 'objectclass' AND lower(val) = 'organizationalunit') > 0 AS is_ou,
       count(*) FILTER (attr = 'objectcategory' AND (lower(val) = 'group' OR lower(val) LIKE 'cn=group,%')) > 0
           AS in_group_category,
       max(val) FILTER (pos = 1 AND attr = 'name') AS uname,
       max(val) FILTER (pos = 1 AND attr = 'samaccountname') AS san,
       max(val) FILTER (pos = 1 AND attr = 'mail') AS mail,
       max(val) FILTER (pos = 1 AND attr = 'cn') AS cn,
       max(val) FILTER (pos = 1 AND attr = 'displayname') AS display_name,
       max(val) FILTER (pos = 1 AND attr = 'givenname') AS given_name,
       max(val) FILTER (pos = 1 AND attr = 'sn') AS sn,
       max(val) FILTER (pos = 1 AND attr = 'userprincipalname') AS upn,
       max(val) FILTER (pos = 1 AND attr = 'distinguishedname') AS distinguished_name,
       max(val) FILTER (pos = 1 AND attr = 'description') AS description,
       max(val) FILTER (pos = 1 AND attr = 'whencreated') AS when_created,
       (max(val) FILTER (pos = 1 AND attr = 'useraccountcontrol' AND regexp_full_match(val, '[0-9]{1,18}')))::BIGINT
           AS flags
FROM (SELECT DISTINCT dn FROM dir_entries WHERE dn IS NOT NULL)
LEFT JOIN {{entry_values}} USING (dn)
GROUP BY dn
