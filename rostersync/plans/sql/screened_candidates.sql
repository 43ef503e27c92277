-- The outcome of each row of `candidates`, which the enclosing statement defines.
WITH taken AS {{flat_entries}},
checked AS (
    SELECT *, CASE WHEN coalesce(trim(display_name, ' '), '') = '' THEN 'missing_attribute'
                   WHEN lower(dn) IN (SELECT lower(dn) FROM taken) THEN 'dn_exists'
                   WHEN lower(san) IN (SELECT lower(san) FROM taken) THEN 'login_exists' END AS refusal
    FROM candidates
),
first_per_login AS (
    SELECT * FROM checked WHERE refusal IS NULL QUALIFY row_number() OVER (PARTITION BY lower(san) ORDER BY san, id) = 1
),
winners AS (
    SELECT id, san, 'created' AS verdict
    FROM first_per_login QUALIFY row_number() OVER (PARTITION BY lower(dn) ORDER BY san, id) = 1
)
SELECT checked.* EXCLUDE (refusal), coalesce(refusal, verdict, 'duplicate_in_batch') AS outcome
FROM checked LEFT JOIN winners USING (id, san)
