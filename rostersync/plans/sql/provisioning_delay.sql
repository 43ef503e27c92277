-- Days from first eligible hire to first account.
WITH hired AS (
    SELECT person_id, min(recept_date) AS hired_on
    FROM employees WHERE current_post_id IN (SELECT id FROM eligible_posts) GROUP BY ALL
),
created AS (
    SELECT person_id, min(try_strptime(regexp_extract(when_created, '^[0-9]{8}'), '%Y%m%d')::DATE) AS created_on
    FROM person_san m JOIN {{flat_entries}} e ON lower(e.san) = lower(m.san) GROUP BY ALL
),
delays AS (
    SELECT year(hired_on)::INT AS hire_year, (created_on - hired_on)::INT AS delay
    FROM hired JOIN created USING (person_id)
)
SELECT hire_year, count(*) AS person_count, count(*) FILTER (delay <= 7) AS within_week,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days,
       max(delay) AS max_days
FROM delays WHERE delay IS NOT NULL
GROUP BY hire_year
