-- The attribute values of the accepted rows of `proposed`, which the enclosing statement defines.
SELECT id, dn,
       unnest(['displayname', 'sn', 'givenname', 'cn', 'samaccountname', 'userprincipalname', 'useraccountcontrol',
               'objectclass', 'objectclass', 'objectclass', 'objectclass']) AS attr,
       unnest([display_name, sn, given_name, cn, san, san || '@example.org', '514',
               'top', 'person', 'organizationalPerson', 'user']) AS val
FROM {{account_outcomes}}
WHERE outcome = 'created'
