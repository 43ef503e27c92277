-- The faults of the HR tables, counted.
WITH named AS (
    SELECT table_name, count(id) AS all_rows,
           count(id) FILTER (coalesce(trim(description, ' '), '') = '') AS no_name,
           count(id) FILTER (trim(description, ' ') NOT IN ('', description)) AS padded_name
    FROM (VALUES ('persons'), ('departments'), ('posts')) t(table_name)
    LEFT JOIN (
        SELECT 'persons' AS table_name, id, description FROM persons
        UNION ALL SELECT kind || 's', id, description FROM {{units}}
    ) USING (table_name)
    GROUP BY ALL
),
jobs AS (
    SELECT 'employees' AS table_name, count(*) AS all_rows,
           count(*) FILTER (person_id IS NULL) AS no_person,
           count(*) FILTER (current_department_id IS NULL) AS no_department,
           count(*) FILTER (current_post_id IS NULL) AS no_post,
           count(person_id) FILTER (person_id NOT IN (SELECT id FROM persons)) AS unknown_person,
           count(current_department_id) FILTER (current_department_id NOT IN (SELECT id FROM departments))
               AS unknown_department,
           count(current_post_id) FILTER (current_post_id NOT IN (SELECT id FROM posts)) AS unknown_post,
           count(*) FILTER (recept_date IS NULL) AS no_hire_date,
           count(*) FILTER (leave_date < recept_date) AS leave_before_hire,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)) AS repeated_row
    FROM employees
)
FROM (UNPIVOT named ON COLUMNS(* EXCLUDE table_name) INTO NAME check_name VALUE row_count)
UNION ALL FROM (UNPIVOT jobs ON COLUMNS(* EXCLUDE table_name) INTO NAME check_name VALUE row_count)
