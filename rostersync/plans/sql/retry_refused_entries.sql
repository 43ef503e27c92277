-- The change set of a second run on the later export, with only the mappings of the entries that arrived.
WITH sent AS MATERIALIZED (FROM {{run_outcomes}} WHERE outcome = 'created'),
arrived AS MATERIALIZED (
    FROM sent WHERE lower(san) IN (WITH dir_entries AS (FROM dir_entries_later) SELECT lower(san) FROM {{flat_entries}})
),
withdrawn AS (FROM sent EXCEPT FROM arrived)
SELECT * FROM (
    WITH person_san AS (FROM main.person_san UNION ALL SELECT san, id FROM arrived WHERE kind = 'person'),
    department_san AS (FROM main.department_san UNION ALL SELECT san, id FROM arrived WHERE kind = 'department'),
    post_san AS (FROM main.post_san UNION ALL SELECT san, id FROM arrived WHERE kind = 'post'),
    dir_entries AS (FROM dir_entries_later), group_members AS (FROM group_members_later),
    again AS MATERIALIZED (SELECT dn FROM {{run_outcomes}} SEMI JOIN withdrawn USING (kind, id) WHERE outcome = 'created')
    SELECT *, op = 'add_entry' AND dn IN (FROM again) AS retried FROM {{full_sync}}
)
