-- The groups under the department and post OUs.
SELECT regexp_extract(lower(dn), '(?s)^(?:[^\\]|\\.)*,ou=(department|post)s,ou=groups,dc=example,dc=org$', 1) AS kind,
       dn AS group_dn, san, gname
FROM ad_groups
WHERE kind <> ''
