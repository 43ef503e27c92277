-- The change set of a full run, which works on fresh snapshots.
WITH ad_users AS MATERIALIZED {{user_snapshot}}, ad_groups AS MATERIALIZED {{group_snapshot}}
SELECT 1 AS phase, 'add_entry' AS op, dn, attr, val FROM {{user_entries}}
UNION SELECT * FROM {{sync_groups}}
