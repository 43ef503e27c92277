-- The effective memberships that exist only before or only after a membership run.
WITH changes AS MATERIALIZED {{sync_memberships}},
changed_members AS (
    SELECT group_dn, member_dn FROM {{member_pairs}} FULL JOIN changes USING (group_dn, member_dn)
    WHERE op IS DISTINCT FROM 'delete_value'
)
SELECT group_dn, member_dn, if(b.depth IS NULL, 'gained', 'lost') AS change_type, coalesce(b.depth, a.depth) AS depth
FROM {{containment}} b
FULL JOIN (WITH group_members AS (FROM changed_members) FROM {{containment}}) a USING (group_dn, member_dn)
WHERE (b.depth IS NULL OR a.depth IS NULL)
  AND member_dn NOT IN (SELECT lower(group_dn) FROM group_members UNION SELECT group_dn FROM changes)
