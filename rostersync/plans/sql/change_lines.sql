-- The rows of `changes`, which the enclosing statement defines, as numbered LDIF lines.
WITH lines(phase, dn, piece, op, attr, part, name, val) AS (
    SELECT phase, dn, piece, '', '', 0, 'dn', dn FROM changes
    UNION SELECT phase, dn, piece, '', '', 1, 'changetype', if(op = 'add_entry', 'add', 'modify') FROM changes
    UNION SELECT phase, dn, piece, op, attr, 0, split_part(op, '_', 1), attr FROM changes WHERE op <> 'add_entry'
    UNION SELECT phase, dn, piece, op, attr, 1, attr, val FROM changes
    UNION SELECT phase, dn, piece, op, attr, 2, NULL, NULL FROM changes WHERE op <> 'add_entry'
)
SELECT phase, dn, piece, row_number() OVER (PARTITION BY phase, dn, piece ORDER BY op, attr, part, val) AS line_no,
       CASE WHEN name IS NULL THEN '-'
            WHEN regexp_matches(val, '[^ -~]|^[ :<]| $') THEN name || ':: ' || base64(encode(val))
            ELSE name || ': ' || val END AS line
FROM lines
