-- The employments that count on the run date.
SELECT * FROM employees
WHERE leave_date IS NULL OR (recept_date <= DATE '2020-06-15' AND leave_date >= DATE '2020-06-15')
