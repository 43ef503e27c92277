-- Every person's names under the counting rule.
WITH suffixes(n, suffix) AS (SELECT n, (n + 1)::TEXT FROM range(1, 9) r(n) UNION ALL SELECT 9, '#')
SELECT id, display_name, sn, given_name,
       display_name || coalesce(by_name.suffix, '') AS cn,
       login_base || coalesce(by_login.suffix, '') AS san
FROM {{name_parts}}
LEFT JOIN (SELECT lower(uname) AS key, least(count(*), 9) AS n FROM ad_users GROUP BY 1) names
       ON names.key = lower(regexp_replace(display_name, '[ 0-9]', ''))
LEFT JOIN (SELECT lower(san) AS key, least(count(*), 9) AS n FROM ad_users GROUP BY 1) logins
       ON logins.key = lower(login_base)
LEFT JOIN suffixes by_name ON by_name.n = names.n
LEFT JOIN suffixes by_login ON by_login.n = logins.n
