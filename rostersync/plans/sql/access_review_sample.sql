-- The ten members of each group with the least tickets.
SELECT group_dn, member_dn,
       row_number() OVER (
           PARTITION BY group_dn ORDER BY sha256('2020_06|' || group_dn || '|' || member_dn), member_dn
       )::INT AS pick,
       count(*) OVER (PARTITION BY group_dn) AS member_count, member_count / least(member_count, 10) AS weight
FROM {{member_pairs}}
QUALIFY pick <= 10
