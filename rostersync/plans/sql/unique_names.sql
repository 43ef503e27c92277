-- The new accounts, named by the collision-free rule.
WITH people AS (SELECT * FROM {{name_parts}} JOIN {{persons_to_provision}} USING (id) WHERE display_name <> ''),
stems AS (
    SELECT id, 'cn' AS use, regexp_replace(display_name, '[0-9]+$', '') AS stem FROM people
    UNION ALL SELECT id, 'san', regexp_replace(login_base, '[0-9]+$', '') FROM people
),
taken AS (
    SELECT use, lower(regexp_replace(name, '[0-9]+$', '')) AS key,
           max(coalesce(nullif(regexp_extract(name, '[0-9]+$'), '')::HUGEINT, 1)) AS highest
    FROM (SELECT 'cn' AS use, uname AS name FROM ad_users UNION ALL SELECT 'san', san FROM ad_users)
    GROUP BY ALL
),
numbered AS (
    SELECT id, s.use,
           coalesce(highest, 0) + row_number() OVER (PARTITION BY s.use, lower(stem) ORDER BY id) AS number,
           stem
    FROM stems s LEFT JOIN taken t ON t.use = s.use AND key = lower(stem)
)
SELECT id, max(concat(stem, nullif(number, 1))) FILTER (use = 'cn') AS cn,
       max(concat(stem, nullif(number, 1))) FILTER (use = 'san') AS san
FROM numbered GROUP BY id
