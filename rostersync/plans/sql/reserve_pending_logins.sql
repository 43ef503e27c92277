-- Two runs on one export. For the second, the first one's entries exist without a class, so no snapshot has them.
WITH first_run AS MATERIALIZED {{run_outcomes}}, pending AS (FROM first_run WHERE outcome = 'created')
SELECT 1 AS run_no, * FROM first_run
UNION ALL SELECT 2, * FROM (
    WITH person_san AS (FROM main.person_san UNION ALL SELECT san, id FROM pending WHERE kind = 'person'),
    department_san AS (FROM main.department_san UNION ALL SELECT san, id FROM pending WHERE kind = 'department'),
    post_san AS (FROM main.post_san UNION ALL SELECT san, id FROM pending WHERE kind = 'post'),
    dir_entries AS (FROM main.dir_entries UNION ALL SELECT dn, MAP {'samaccountname': [san]} FROM pending)
    FROM {{run_outcomes on 2020-07-01}}
)
