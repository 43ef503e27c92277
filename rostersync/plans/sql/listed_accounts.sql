-- The entries of class user, with the number of groups that list each.
SELECT e.*, coalesce(groups, 0) AS group_count
FROM {{flat_entries}} e
LEFT JOIN (SELECT member_dn, count(*) AS groups FROM {{member_pairs}} GROUP BY ALL) ON member_dn = lower(dn)
WHERE is_user
