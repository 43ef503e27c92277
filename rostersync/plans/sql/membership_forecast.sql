-- The wanted pairs of each coming day, compared with the day before.
WITH daily AS (
    SELECT DISTINCT day, group_dn, member_dn
    FROM (SELECT *, DATE '2020-06-15' + unnest(range(91))::INT AS day FROM {{member_employments}})
    WHERE leave_date IS NULL OR day BETWEEN recept_date AND leave_date
),
day_before AS (SELECT day + 1 AS day, group_dn, member_dn FROM daily)
SELECT day AS change_date, group_dn, member_dn, op
FROM (
    SELECT *, 'add_value' AS op FROM (FROM daily EXCEPT FROM day_before)
    UNION ALL SELECT *, 'delete_value' FROM (FROM day_before EXCEPT FROM daily)
)
WHERE day BETWEEN DATE '2020-06-16' AND DATE '2020-09-13'
