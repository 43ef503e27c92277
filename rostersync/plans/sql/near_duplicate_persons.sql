-- The names one edit apart: both fit the same text before and after a gap of at most one character.
WITH names AS (
    SELECT lower(replace(description, ' ', '')) AS name, min(id) AS id, count(*) AS persons
    FROM persons WHERE name <> '' GROUP BY name
),
gaps AS (
    SELECT *, left(name, cut) AS head, substr(name, cut + width + 1) AS tail
    FROM (SELECT *, unnest([0, 1]) AS width FROM (SELECT *, unnest(range(length(name) + 1)) AS cut FROM names))
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.id AS id_a, b.id AS id_b,
       a.persons AS persons_a, b.persons AS persons_b
FROM gaps a JOIN gaps b USING (head, tail)
WHERE a.name < b.name
