-- The user accounts without a known person.
SELECT dn, a.san, if(count(person_id) = 0, 'unmapped', 'unknown_person') AS reason,
       regexp_full_match(lower(dn), '(?s)([^\\]|\\.)*,ou=people,dc=example,dc=org') AS in_user_ou, group_count
FROM {{listed_accounts}} a
LEFT JOIN person_san m ON lower(m.san) = lower(a.san)
LEFT JOIN persons ON id = person_id
WHERE NOT is_computer
GROUP BY dn, a.san, group_count
HAVING count(id) = 0
