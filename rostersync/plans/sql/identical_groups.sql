-- The groups with equal member lists.
SELECT group_dn, min(group_dn) OVER same AS first_group, count(*) OVER same AS group_count, len(members) AS member_count
FROM (SELECT group_dn, list(member_dn ORDER BY member_dn) AS members FROM {{member_pairs}} GROUP BY ALL)
WHERE len(members) >= 2
WINDOW same AS (PARTITION BY members)
QUALIFY group_count > 1
