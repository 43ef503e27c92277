-- The four standard searches.
WITH searches(search_name, base, min_levels, max_levels, class, asked) AS (VALUES
    ('top_ous', 'dc=example,dc=org', 1, 1, 'organizationalunit', ['ou']),
    ('people_ou', 'ou=people,dc=example,dc=org', 0, 0, 'organizationalunit', ['ou', 'objectclass']),
    ('groups', 'ou=groups,dc=example,dc=org', 0, NULL, 'group', ['displayname', 'description']),
    ('branches', 'ou=branches,dc=example,dc=org', 0, NULL, 'top', ['samaccountname', 'mail'])
),
vals AS {{entry_values}}
SELECT DISTINCT search_name, a.dn, v.attr, v.val
FROM searches
JOIN {{entry_ancestors}} a ON ancestor = base AND levels BETWEEN min_levels AND coalesce(max_levels, levels)
JOIN vals c ON c.dn = a.dn AND c.attr = 'objectclass' AND lower(c.val) = class
LEFT JOIN vals v ON v.dn = a.dn AND list_contains(asked, v.attr)
