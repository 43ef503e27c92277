-- The wanted members of each group as sorted lists of at most 1500.
SELECT kind, group_dn, piece,
       coalesce(list(member_dn ORDER BY member_dn) FILTER (member_dn IS NOT NULL), []) AS members
FROM (
    SELECT *, ceil(row_number() OVER (PARTITION BY group_dn ORDER BY member_dn) / 1500)::BIGINT AS piece
    FROM {{wanted_membership}}
)
GROUP BY ALL
