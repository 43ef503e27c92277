-- The mappings of the entries that would be created.
SELECT 'person' AS kind, id, san FROM {{provision_users}} WHERE outcome = 'created'
UNION ALL SELECT kind, id, san FROM {{provision_groups}} WHERE outcome = 'created'
