-- Every non-null value of every entry, with its place in the attribute.
SELECT DISTINCT dn, attr, pos::INT AS pos, val
FROM (
    SELECT dn, lower(a.key) AS attr, generate_subscripts(a.value, 1) AS pos, unnest(a.value) AS val
    FROM (SELECT dn, unnest(map_entries(attrs)) AS a FROM dir_entries WHERE dn IS NOT NULL)
)
WHERE val IS NOT NULL
