-- The pairs of groups with a Jaccard similarity of at least 0.8.
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY group_dn) AS size FROM {{member_pairs}} QUALIFY size >= 5)
SELECT a.group_dn AS group_a, b.group_dn AS group_b, count(*) AS shared_members,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (member_dn)
WHERE a.group_dn < b.group_dn
GROUP BY a.group_dn, b.group_dn, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
