-- The changes of a full run that the later export does not reflect. A new entry is found by its login.
WITH planned AS MATERIALIZED {{full_sync}}, facts AS MATERIALIZED {{later_facts}},
arrivals AS (
    SELECT p.dn, min(lower(e.dn)) AS found_at
    FROM planned p JOIN (WITH dir_entries AS (FROM dir_entries_later) FROM {{flat_entries}}) e ON lower(e.san) = lower(p.val)
    WHERE p.attr = 'samaccountname' GROUP BY ALL
),
asked AS (SELECT *, if(op = 'add_entry', found_at, lower(dn)) AS place FROM planned LEFT JOIN arrivals USING (dn)),
checked AS (
    SELECT *, EXISTS (FROM facts f WHERE f.dn = a.place AND f.attr = a.attr AND f.val = a.val) AS present,
           (SELECT count(*) FROM facts f WHERE f.dn = a.place AND f.attr = a.attr) AS held
    FROM asked a
)
SELECT phase, op, dn, attr, val,
       CASE WHEN op = 'delete_value' THEN if(present, 'not_removed', NULL)
            WHEN place IS NULL THEN 'entry_missing'
            WHEN NOT present AND attr <> 'useraccountcontrol' THEN 'value_missing'
            WHEN op = 'replace_attr' AND held > 1 THEN 'old_value_kept' END AS reason
FROM checked WHERE reason IS NOT NULL
