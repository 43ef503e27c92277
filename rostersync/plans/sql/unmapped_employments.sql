-- The employments of persons without a login.
SELECT * FROM employees ANTI JOIN person_san USING (person_id) WHERE person_id IS NOT NULL
