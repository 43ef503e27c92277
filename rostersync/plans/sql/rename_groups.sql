-- The attributes that renaming changes.
WITH wanted AS (SELECT dn, max(description) AS new_val FROM {{group_renames}} GROUP BY dn),
present AS (
    SELECT * FROM {{flat_entries}} WHERE is_group QUALIFY row_number() OVER (PARTITION BY lower(dn) ORDER BY dn) = 1
)
SELECT * FROM (
    SELECT w.dn, unnest(['displayname', 'description']) AS attr, unnest([display_name, description]) AS old_val, new_val
    FROM wanted w JOIN present p ON lower(p.dn) = lower(w.dn)
)
WHERE old_val IS DISTINCT FROM new_val
