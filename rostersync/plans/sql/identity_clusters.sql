-- The persons linked by chains of shared logins.
WITH RECURSIVE held AS (SELECT DISTINCT person_id, lower(san) AS login FROM person_san),
links AS (
    SELECT a.person_id, b.person_id AS other FROM held a JOIN held b USING (login) WHERE a.person_id <> b.person_id
),
reached(person_id, other) AS (
    FROM links UNION SELECT r.person_id, l.other FROM reached r JOIN links l ON l.person_id = r.other
)
SELECT r.person_id, min(other) AS cluster_id, count(DISTINCT other) AS person_count,
       count(DISTINCT login) AS login_count
FROM reached r JOIN held h ON h.person_id = r.other
GROUP BY r.person_id
