-- The hand-granted memberships that a group further down, outside any common ring, gives anyway.
WITH contained AS MATERIALIZED {{containment}}, pairs AS MATERIALIZED {{member_pairs}}
SELECT p.group_dn, p.member_dn, min(inside.group_dn) AS through_group
FROM pairs p
JOIN contained c ON c.group_dn = p.group_dn
JOIN pairs inside ON inside.group_dn = c.member_dn AND inside.member_dn = p.member_dn
WHERE p.member_dn NOT IN (SELECT lower(group_dn) FROM group_members)
  AND NOT regexp_full_match(p.group_dn, '(?s)([^\\]|\\.)*,ou=(departments|posts),ou=groups,dc=example,dc=org')
  AND NOT EXISTS (FROM contained back WHERE back.group_dn = inside.group_dn AND back.member_dn = p.group_dn)
GROUP BY p.group_dn, p.member_dn
