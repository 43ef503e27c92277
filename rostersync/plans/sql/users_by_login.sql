-- The stored and the fresh user snapshot side by side, one row per login.
WITH kept AS (
    SELECT lower(u.san) AS login, side, u
    FROM (SELECT 'old' AS side, u FROM ad_users u UNION ALL SELECT 'new', u FROM {{user_snapshot}} u)
    WHERE u.san <> ''
    QUALIFY row_number() OVER (PARTITION BY login, side ORDER BY u.distinguished_name, u) = 1
)
SELECT login, any_value(u) FILTER (side = 'old') AS o, any_value(u) FILTER (side = 'new') AS n FROM kept GROUP BY login
