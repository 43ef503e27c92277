-- The accounts of active staff that are disabled or have no mailbox.
SELECT dn, a.san, person_id, recept_date AS hired_on,
       coalesce(flags & 2 > 0, false) AS needs_enabling, coalesce(mail, '') = '' AS needs_mailbox
FROM {{flat_entries}} a
JOIN person_san m ON lower(m.san) = lower(a.san)
JOIN {{active_employments}} USING (person_id)
WHERE is_user AND (needs_enabling OR needs_mailbox)
QUALIFY row_number() OVER (PARTITION BY dn ORDER BY person_id, recept_date NULLS LAST) = 1
