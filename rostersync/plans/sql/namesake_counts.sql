-- The login bases that several persons share.
SELECT *,
       (SELECT count(*) FROM ad_users WHERE lower(san) = base) AS exact_accounts,
       (SELECT count(*) FROM ad_users
        WHERE rtrim(lower(san), '0123456789') = rtrim(base, '0123456789')
          AND starts_with(lower(san), base) AND lower(san) <> base) AS numbered_accounts
FROM (
    SELECT lower(login_base) AS base, count(*) AS person_count, count(DISTINCT lower(display_name)) AS name_count,
           count(*) FILTER (id NOT IN (SELECT person_id FROM person_san)) AS unmapped_count
    FROM {{name_parts}} WHERE login_base <> ''
    GROUP BY base HAVING count(*) > 1
)
