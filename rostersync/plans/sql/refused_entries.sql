-- The refused accounts and groups.
SELECT kind, id AS source_id, san, dn, outcome AS reason
FROM (SELECT 'person' AS kind, * FROM {{provision_users}} UNION ALL BY NAME FROM {{provision_groups}})
WHERE outcome <> 'created'
