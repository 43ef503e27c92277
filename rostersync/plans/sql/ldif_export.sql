-- The group change set as LDIF.
WITH changes AS MATERIALIZED (SELECT *, 1 AS piece FROM {{sync_groups}})
SELECT * EXCLUDE (piece) FROM {{change_lines}}
