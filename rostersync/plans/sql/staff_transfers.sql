-- Neighbouring employments of a person in different departments.
SELECT DISTINCT * FROM (
    SELECT person_id, lag(leave_date) OVER career AS left_on, recept_date AS started_on,
           lag(current_department_id) OVER career AS from_department, current_department_id AS to_department
    FROM (SELECT DISTINCT * FROM employees)
    WHERE person_id IS NOT NULL AND current_department_id <> '000000188'
      AND coalesce(leave_date, recept_date) >= recept_date
    WINDOW career AS (
        PARTITION BY person_id ORDER BY recept_date, leave_date NULLS LAST, current_department_id, current_post_id
    )
)
WHERE from_department <> to_department AND started_on - left_on BETWEEN 0 AND 31
