-- Everything that each group contains at any depth, found level by level.
WITH RECURSIVE steps AS {{member_pairs}},
reached(group_dn, member_dn, depth) USING KEY (group_dn, member_dn) AS (
    SELECT group_dn, member_dn, 1 FROM steps
    UNION ALL
    SELECT DISTINCT r.group_dn, s.member_dn, r.depth + 1
    FROM reached r
    JOIN steps s ON s.group_dn = r.member_dn
    ANTI JOIN recurring.reached k ON k.group_dn = r.group_dn AND k.member_dn = s.member_dn
)
SELECT * FROM reached
