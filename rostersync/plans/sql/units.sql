-- Departments and posts as one table.
SELECT 'department' AS kind, id, description FROM departments UNION ALL SELECT 'post', id, description FROM posts
