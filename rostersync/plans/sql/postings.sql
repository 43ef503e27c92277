-- Each employment once per unit that it names, and whether it counts on the run date.
SELECT *, coalesce(leave_date IS NULL OR DATE '2020-06-15' BETWEEN recept_date AND leave_date, false) AS active
FROM (
    SELECT 'department' AS kind, current_department_id AS id, * FROM employees
    UNION ALL SELECT 'post', current_post_id, * FROM employees
)
WHERE id IS NOT NULL
