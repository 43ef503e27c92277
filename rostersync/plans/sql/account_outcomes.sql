-- The DN and outcome of each row of `proposed`, which the enclosing statement defines.
WITH candidates AS (
    SELECT *, CASE WHEN display_name <> '' THEN
        'cn=' || if(cn LIKE '#%', '\', '') || regexp_replace(cn, '[,+"\\<>;]', '\\\0', 'g')
        || ',OU=People,DC=example,DC=org'
    END AS dn
    FROM proposed
)
SELECT * FROM {{screened_candidates}}
