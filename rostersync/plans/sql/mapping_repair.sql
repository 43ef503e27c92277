-- The lost mappings that can be recovered without guessing.
SELECT 'person' AS kind, id AS source_id, san, distinguished_name AS dn
FROM {{name_parts}} JOIN ad_users USING (display_name)
WHERE display_name <> ''
  AND id NOT IN (SELECT person_id FROM person_san)
  AND lower(san) NOT IN (SELECT lower(san) FROM person_san)
  AND regexp_full_match(lower(distinguished_name), '(?s)([^\\]|\\.)*,ou=people,dc=example,dc=org')
  AND starts_with(lower(san), lower(login_base))
  AND regexp_full_match(substr(san, length(login_base) + 1), '[0-9]*')
QUALIFY count(*) OVER (PARTITION BY id) = 1 AND count(*) OVER (PARTITION BY distinguished_name) = 1
UNION ALL
SELECT u.kind, id, san, group_dn
FROM (FROM {{units}} ANTI JOIN {{unit_logins}} USING (kind, id)) u
JOIN {{target_groups}} g ON g.kind = u.kind AND san = if(u.kind = 'post', 'post', 'dept') || id
