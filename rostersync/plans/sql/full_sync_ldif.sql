-- The change set of a full run as LDIF, in records of at most 5000 values.
WITH changes AS MATERIALIZED (
    SELECT *, ceil(row_number() OVER (PARTITION BY phase, dn ORDER BY op, attr, val) / 5000)::INT AS piece
    FROM {{full_sync}}
)
SELECT * FROM {{change_lines}}
