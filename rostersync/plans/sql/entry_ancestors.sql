-- Each entry with itself and every DN above it, in lower case, and how many levels up that is.
WITH RECURSIVE climb(dn, ancestor, levels) AS (
    SELECT DISTINCT dn, lower(dn), 0 FROM dir_entries WHERE dn IS NOT NULL
    UNION ALL
    SELECT dn, regexp_replace(ancestor, '(?s)^([^,\\]|\\.)*,', ''), levels + 1
    FROM climb
    WHERE regexp_matches(ancestor, '(?s)^([^,\\]|\\.)*,')
)
SELECT * FROM climb
