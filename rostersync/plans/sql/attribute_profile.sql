-- The attributes of each class of entry.
WITH vals AS {{entry_values}},
classed AS (
    SELECT dn, coalesce(lower(arg_max(val, pos) FILTER (attr = 'objectclass')), 'none') AS entry_class
    FROM (SELECT DISTINCT dn FROM dir_entries WHERE dn IS NOT NULL) LEFT JOIN vals USING (dn)
    GROUP BY dn
)
SELECT entry_class, attr, class_entries, count(DISTINCT dn) AS with_value,
       count(DISTINCT dn) FILTER (own_values > 1) AS multi_valued,
       count(DISTINCT val) AS distinct_values, max(length(val))::INT AS max_length
FROM (SELECT *, count(*) OVER (PARTITION BY entry_class) AS class_entries FROM classed)
JOIN (SELECT *, count(*) OVER (PARTITION BY dn, attr) AS own_values FROM vals) USING (dn)
GROUP BY ALL
