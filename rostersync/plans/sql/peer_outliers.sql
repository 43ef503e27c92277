-- The hand-granted memberships that are rare among the member's peers.
WITH pairs AS (
    SELECT *,
           regexp_full_match(group_dn, '(?s)([^\\]|\\.)*,ou=(departments|posts),ou=groups,dc=example,dc=org')
               AS is_unit,
           count(*) OVER (PARTITION BY group_dn) - 1 AS peers
    FROM {{member_pairs}}
),
shares AS (
    SELECT h.group_dn, member_dn, u.peers, (count(*) OVER (PARTITION BY u.group_dn, h.group_dn) - 1) / u.peers AS share
    FROM pairs u JOIN pairs h USING (member_dn)
    WHERE u.is_unit AND u.peers > 0 AND NOT h.is_unit
)
SELECT group_dn, member_dn, max(peers) AS most_peers, max(share) AS best_share
FROM shares
GROUP BY ALL
HAVING most_peers >= 5 AND best_share < 0.05
