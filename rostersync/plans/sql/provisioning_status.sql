-- Whether each person has an account and, if not, why.
WITH active AS (SELECT DISTINCT * FROM {{active_employments}})
SELECT id,
       CASE WHEN EXISTS (FROM person_san JOIN ad_users USING (san) WHERE person_id = p.id) THEN 'has_account'
            WHEN EXISTS (FROM person_san WHERE person_id = p.id) THEN 'account_missing'
            WHEN NOT EXISTS (FROM employees WHERE person_id = p.id) THEN 'never_employed'
            WHEN NOT EXISTS (FROM active WHERE person_id = p.id) THEN 'not_active'
            WHEN NOT EXISTS (FROM active JOIN eligible_posts e ON e.id = current_post_id WHERE person_id = p.id)
                THEN 'post_not_eligible'
            ELSE 'waiting' END AS status,
       (SELECT count(*) FROM active WHERE person_id = p.id) AS active_employments,
       (SELECT count(DISTINCT san) FROM person_san WHERE person_id = p.id) AS login_count
FROM persons p
