-- The pairs that are wanted but not present, or present but not wanted.
WITH wanted AS (
    SELECT lower(group_dn) AS group_dn, lower(member_dn) AS member_dn FROM {{member_employments}} WHERE active
),
present AS {{member_pairs}}
SELECT kind, group_dn, member_dn, op
FROM (
    SELECT *, 'add_value' AS op FROM (FROM wanted EXCEPT FROM present)
    UNION ALL SELECT *, 'delete_value' FROM (FROM present EXCEPT FROM wanted)
)
JOIN {{live_targets}} USING (group_dn)
