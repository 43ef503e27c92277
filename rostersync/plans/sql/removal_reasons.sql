-- Why each member is removed.
WITH mapped_groups AS (
    SELECT lower(group_dn) FROM {{target_groups}} JOIN {{unit_logins}} USING (kind, san) JOIN {{units}} USING (kind, id)
),
holders AS (SELECT lower(distinguished_name) AS dn, person_id FROM ad_users LEFT JOIN person_san USING (san))
SELECT kind, group_dn, member_dn,
       CASE WHEN group_dn NOT IN (FROM mapped_groups) THEN 'group_unmapped'
            WHEN member_dn NOT IN (SELECT dn FROM holders) THEN 'not_in_snapshot'
            WHEN member_dn NOT IN (SELECT dn FROM holders WHERE person_id IS NOT NULL) THEN 'account_unmapped'
            WHEN member_dn NOT IN (SELECT dn FROM holders JOIN {{active_employments}} USING (person_id)) THEN 'left'
            ELSE 'works_elsewhere' END AS reason
FROM {{sync_memberships}}
WHERE op = 'delete_value'
