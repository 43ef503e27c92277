-- What lies in and below every OU.
WITH entries AS {{flat_entries}}
SELECT ou_dn, depth, count(*) FILTER (levels = 1) AS children,
       count(*) FILTER (levels > 0 AND is_user AND NOT is_computer) AS users,
       count(*) FILTER (levels > 0 AND is_computer) AS computers,
       count(*) FILTER (levels > 0 AND is_group) AS group_count,
       count(*) FILTER (levels > 0 AND is_ou) AS ou_count
FROM (SELECT DISTINCT lower(dn) AS ou_dn, depth FROM entries JOIN {{entry_summaries}} USING (dn) WHERE is_ou)
JOIN {{entry_ancestors}} ON ancestor = ou_dn
JOIN entries USING (dn)
GROUP BY ALL
