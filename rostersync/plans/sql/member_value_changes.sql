-- The changes that add and remove members.
SELECT if(kind = 'post', 6, 4) AS phase, op, group_dn AS dn, 'member' AS attr, member_dn AS val
FROM {{sync_memberships}}
