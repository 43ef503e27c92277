-- The audit lines of the created accounts.
WITH proposed AS {{new_accounts}}
SELECT '2020_06' AS log_month, dn, display_name, sn, given_name, cn, san,
       'top,person,organizationalPerson,user' AS object_class, san || '@example.org' AS upn, '514' AS account_control
FROM {{account_outcomes}}
WHERE outcome = 'created'
