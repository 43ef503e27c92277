-- The faults of every distinct mapping.
WITH pairs AS (
    SELECT kind, id, san, count(*) AS copies
    FROM (FROM {{unit_logins}} UNION ALL SELECT 'person', person_id, san FROM person_san)
    GROUP BY ALL
),
known AS (SELECT kind, id FROM {{units}} UNION ALL SELECT 'person', id FROM persons),
logins AS (SELECT true AS is_person, san FROM ad_users UNION ALL SELECT false, san FROM ad_groups),
checked AS (
    SELECT kind, id AS source_id, san,
           NOT EXISTS (FROM known k WHERE k.kind = p.kind AND k.id = p.id) AS unknown_id,
           NOT EXISTS (FROM logins l WHERE is_person = (kind = 'person') AND lower(l.san) = lower(p.san))
               AS login_missing,
           EXISTS (FROM logins l WHERE is_person = (kind = 'person') AND lower(l.san) = lower(p.san))
               AND NOT EXISTS (FROM logins l WHERE is_person = (kind = 'person') AND l.san = p.san) AS wrong_case,
           count(*) OVER (PARTITION BY kind, san) > 1 AS login_shared,
           count(*) OVER (PARTITION BY kind, id) > 1 AS several_logins,
           copies > 1 AS repeated
    FROM pairs p
)
SELECT kind, source_id, san, fault
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (kind, source_id, san)) INTO NAME fault VALUE found)
WHERE found
