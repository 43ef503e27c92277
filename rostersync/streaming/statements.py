"""DuckDB reference queries for the streaming jobs' output after all input is processed, using the example settings."""

from rostersync.plans import sql

MEMBER_ADDITIONS = f"""
SELECT kind, group_dn, member_dn FROM ({sql.load_statement("sync_memberships")}) WHERE op = 'add_value'
"""

UPSERTED_SNAPSHOT = f"""
WITH arrived AS (SELECT DISTINCT * FROM ({sql.load_statement("user_snapshot")}) WHERE san <> '')
SELECT * FROM arrived
UNION ALL SELECT * FROM ad_users WHERE lower(san) NOT IN (SELECT lower(san) FROM arrived)
"""

MONTHLY_HIRES = """
SELECT current_department_id AS department_id, date_trunc('month', recept_date)::DATE AS hire_month,
       count(*) AS hires,
       count(*) FILTER (current_post_id IN (SELECT id FROM eligible_posts)) AS eligible_hires,
       count(leave_date) AS fixed_term
FROM (SELECT DISTINCT * FROM employees WHERE recept_date IS NOT NULL)
GROUP BY 1, 2
"""

PENDING_ACCOUNTS_SQL = f"""
SELECT person_id, min(recept_date) AS first_hired, min(san) AS san,
       if(count(san) > 0, 'provisioned', 'pending') AS status
FROM ({sql.load_statement("active_employments")}) LEFT JOIN person_san USING (person_id)
WHERE person_id IS NOT NULL AND current_post_id IN (SELECT id FROM eligible_posts)
GROUP BY person_id
"""
