-- The wanted members of every target group; one null member for a group without any.
SELECT DISTINCT kind, group_dn, member_dn
FROM {{target_groups}} LEFT JOIN (SELECT * FROM {{member_employments}} WHERE active) USING (kind, group_dn)
