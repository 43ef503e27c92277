-- Member counts per group before and after a membership run.
SELECT *, members_before + added - removed AS members_after, removed >= 3 AND 2 * removed > members_before AS held
FROM (
    SELECT kind, group_dn, coalesce(any_value(members), 0) AS members_before,
           count(*) FILTER (op = 'add_value') AS added, count(*) FILTER (op = 'delete_value') AS removed
    FROM {{live_targets}}
    LEFT JOIN (SELECT group_dn, count(*) AS members FROM {{member_pairs}} GROUP BY ALL) USING (group_dn)
    LEFT JOIN {{sync_memberships}} USING (kind, group_dn)
    GROUP BY ALL
)
