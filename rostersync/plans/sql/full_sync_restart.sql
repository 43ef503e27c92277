-- The mappings and audit lines after exactly one full run.
WITH ad_users AS MATERIALIZED {{user_snapshot}},
made_users AS MATERIALIZED (SELECT 'person' AS kind, id, san FROM {{provision_users}} WHERE outcome = 'created')
SELECT kind, id AS source_id, san, count(*) AS mapping_rows, coalesce(max(lines), 0) AS audit_lines
FROM (
    FROM made_users
    UNION ALL SELECT 'person', person_id, san FROM person_san
    UNION ALL FROM {{unit_logins}}
    UNION ALL SELECT kind, id, san FROM {{provision_groups}} WHERE outcome = 'created'
)
LEFT JOIN (SELECT kind, san, count(*) AS lines FROM made_users GROUP BY ALL) USING (kind, san)
GROUP BY kind, id, san
