-- The outcome of every new account and group of a full run.
WITH ad_users AS MATERIALIZED {{user_snapshot}}
SELECT 'person' AS kind, id, san, dn, outcome FROM {{provision_users}}
UNION ALL SELECT kind, id, san, dn, outcome FROM {{provision_groups}}
