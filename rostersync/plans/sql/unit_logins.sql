-- The mappings of departments and posts as one table.
SELECT 'department' AS kind, department_id AS id, san FROM department_san
UNION ALL SELECT 'post', post_id, san FROM post_san
