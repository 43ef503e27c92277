-- The group that each unmapped unit should get.
SELECT kind, id, if(kind = 'post', 'post', 'dept') || id AS san,
       if(kind = 'post', trim(description, ' '), description) AS display_name,
       'cn=' || regexp_replace(san, '[,+"\\<>;]', '\\\0', 'g') || if(kind = 'post', ',OU=Posts', ',OU=Departments')
           || ',OU=Groups,DC=example,DC=org' AS dn
FROM (SELECT * FROM {{units}} ANTI JOIN {{unit_logins}} USING (kind, id))
WHERE NOT (kind = 'department' AND id = '000000188')
