-- The differences between the two exports that the change set of a full run does not explain.
WITH planned AS MATERIALIZED (SELECT op, lower(dn) AS dn, attr, val FROM {{full_sync}}),
old_entries AS (SELECT DISTINCT lower(dn) AS dn FROM dir_entries WHERE dn IS NOT NULL),
new_entries AS (SELECT DISTINCT lower(dn) AS dn FROM dir_entries_later WHERE dn IS NOT NULL),
old_facts AS MATERIALIZED {{directory_facts}}, new_facts AS MATERIALIZED {{later_facts}},
changed AS (
    SELECT 'add_value' AS op, * FROM (FROM new_facts EXCEPT FROM old_facts)
    UNION ALL SELECT 'delete_value', * FROM (FROM old_facts EXCEPT FROM new_facts)
)
SELECT * FROM changed c
WHERE dn IN (FROM old_entries INTERSECT FROM new_entries) AND attr <> 'distinguishedname' AND NOT EXISTS (
    FROM planned p WHERE p.dn = c.dn AND p.attr = c.attr
    AND if(p.op = 'replace_attr', (p.val = c.val) = (c.op = 'add_value'), p.op = c.op AND p.val = c.val)
)
UNION ALL SELECT 'delete_entry', dn, NULL, NULL FROM (FROM old_entries EXCEPT FROM new_entries)
UNION ALL SELECT 'add_entry', dn, NULL, NULL
FROM (FROM new_entries EXCEPT FROM old_entries EXCEPT SELECT dn FROM planned WHERE op = 'add_entry')
