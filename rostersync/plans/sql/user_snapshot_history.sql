-- The versions of each account after loading the stored snapshot and then the fresh one.
WITH compared AS (
    SELECT *, [o.display_name, o.mail, o.distinguished_name]
              IS DISTINCT FROM [n.display_name, n.mail, n.distinguished_name] AS changed
    FROM {{users_by_login}}
)
SELECT login, DATE '2020-03-02' AS valid_from, if(changed, DATE '2020-06-15', NULL) AS valid_to,
       o.display_name, o.mail, o.distinguished_name
FROM compared WHERE o IS NOT NULL
UNION ALL
SELECT login, DATE '2020-06-15', NULL, n.display_name, n.mail, n.distinguished_name
FROM compared WHERE n IS NOT NULL AND changed
