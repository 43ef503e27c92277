-- The wanted members as one sorted list per group.
SELECT kind, group_dn, count(member_dn) AS member_count,
       coalesce(list(member_dn ORDER BY member_dn) FILTER (member_dn IS NOT NULL), []) AS members
FROM {{wanted_membership}}
GROUP BY ALL
