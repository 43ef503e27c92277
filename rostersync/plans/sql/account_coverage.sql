-- The share of active staff with an account.
SELECT ['both', 'department', 'post', 'all'][grouping(current_department_id, current_post_id) + 1] AS grain,
       current_department_id AS department_id, current_post_id AS post_id,
       count(DISTINCT person_id) AS staff, count(DISTINCT holder) AS with_account,
       with_account / nullif(staff, 0) AS coverage
FROM {{active_employments}}
LEFT JOIN (SELECT DISTINCT person_id AS holder FROM person_san JOIN ad_users USING (san)) ON holder = person_id
WHERE person_id || current_department_id || current_post_id IS NOT NULL
GROUP BY CUBE (current_department_id, current_post_id)
