-- Unbroken periods: one starts on each hire date that no earlier employment reaches.
WITH jobs AS (
    SELECT DISTINCT * FROM {{postings}}
    WHERE person_id IS NOT NULL AND coalesce(leave_date, recept_date) >= recept_date
),
starts AS (
    SELECT DISTINCT kind, id, person_id, recept_date AS first_day
    FROM jobs j
    WHERE NOT EXISTS (
        FROM jobs e
        WHERE e.kind = j.kind AND e.id = j.id AND e.person_id = j.person_id
          AND e.recept_date < j.recept_date AND (e.leave_date IS NULL OR e.leave_date + 1 >= j.recept_date)
    )
)
SELECT j.kind, j.id AS unit_id, j.person_id, first_day,
       if(count(leave_date) = count(*), max(leave_date), NULL) AS last_day, count(*) AS employments
FROM jobs j
ASOF JOIN starts s ON s.kind = j.kind AND s.id = j.id AND s.person_id = j.person_id AND recept_date >= first_day
GROUP BY ALL
