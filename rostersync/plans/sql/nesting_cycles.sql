-- The groups that contain each other.
WITH inside AS {{containment}}
SELECT a.group_dn, min(a.member_dn) AS ring_dn, count(*) AS ring_size
FROM inside a JOIN inside b ON b.group_dn = a.member_dn AND b.member_dn = a.group_dn
GROUP BY a.group_dn
