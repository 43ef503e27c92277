-- The directory after a full run, value by value.
WITH changes AS MATERIALIZED (SELECT op, lower(dn) AS key, dn, attr, val FROM {{full_sync}}),
added AS (FROM changes WHERE op = 'add_entry')
SELECT lower(v.dn) AS dn, v.attr, pos, v.val
FROM {{entry_values}} v ANTI JOIN changes c ON c.op = 'replace_attr' AND c.key = lower(v.dn) AND c.attr = v.attr
UNION SELECT key, attr, 1, max(val) FROM changes WHERE op = 'replace_attr' GROUP BY ALL
UNION SELECT key, attr,
             if(attr = 'objectclass',
                MAP {'top': 1, 'person': 2, 'organizationalPerson': 3, 'user': 4, 'group': 2}[val], 1),
             val
      FROM added
UNION SELECT key, 'distinguishedname', 1, dn FROM added
UNION SELECT key, 'name', 1, val FROM added WHERE attr = 'cn'
UNION SELECT key, 'objectcategory', 1, val FROM added WHERE attr = 'objectclass' AND val IN ('person', 'group')
UNION SELECT key, 'member', 0, val FROM changes WHERE op = 'add_value'
UNION (
    SELECT group_dn, 'member', 0, member_dn FROM {{member_pairs}}
    EXCEPT SELECT key, 'member', 0, val FROM changes WHERE op = 'delete_value'
)
