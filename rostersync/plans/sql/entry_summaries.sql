-- Each entry's place in the tree and its attributes.
SELECT dn,
       CASE WHEN contains(parts[1], '=')
            THEN regexp_replace(substr(parts[1], instr(parts[1], '=') + 1), '(?s)\\(.)', '\1', 'g') END AS leaf_name,
       CASE WHEN len(parts) > 1 THEN lower(array_to_string(parts[2:], ',')) END AS parent_dn,
       CASE WHEN len(parts) > 2 AND lower(array_to_string(parts[-2:], ',')) = 'dc=example,dc=org'
            THEN lower(array_to_string(parts[-3:], ',')) END AS top_dn,
       len(parts)::INT AS depth,
       coalesce(attr_names, '') AS attr_names,
       coalesce(value_count, 0) AS value_count
FROM (
    SELECT DISTINCT dn, regexp_extract_all(',' || dn, '(?s),((?:[^,\\]|\\.?)*)', 1) AS parts
    FROM dir_entries WHERE dn IS NOT NULL
)
LEFT JOIN (
    SELECT dn, string_agg(DISTINCT attr, ',' ORDER BY attr) AS attr_names, count(*) AS value_count
    FROM {{entry_values}} GROUP BY dn
) USING (dn)
