-- The members without an entry.
SELECT member_dn, regexp_full_match(member_dn, '(?s)([^\\]|\\.)*,dc=example,dc=org') AS in_domain,
       count(*) AS group_count, min(group_dn) AS first_group
FROM {{member_pairs}} ANTI JOIN dir_entries ON lower(dn) = member_dn
GROUP BY member_dn
