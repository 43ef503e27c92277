-- The staff at each month's end, compared with the month before.
WITH present AS (
    SELECT DISTINCT kind, id, person_id, n
    FROM (SELECT *, unnest(range(61)) AS n FROM {{postings}} WHERE person_id IS NOT NULL)
    WHERE last_day(DATE '2015-05-01' + to_months(n::INT)) BETWEEN recept_date AND coalesce(leave_date, 'infinity')
)
SELECT kind, id AS unit_id, last_day(DATE '2015-05-01' + to_months(n::INT)) AS month_end,
       count(now) AS staff, count(*) FILTER (earlier IS NULL) AS joined, count(*) FILTER (now IS NULL) AS departed
FROM (SELECT *, true AS now FROM present)
FULL JOIN (SELECT kind, id, person_id, n + 1 AS n, true AS earlier FROM present) USING (kind, id, person_id, n)
WHERE n BETWEEN 1 AND 60
GROUP BY ALL
