-- The parts of each person's name.
SELECT id, name AS display_name,
       split_part(name, ' ', 1) AS sn,
       CASE WHEN len(words) < 2 THEN name ELSE trim(substr(name, length(words[1]) + 1), ' ') END AS given_name,
       CASE WHEN len(words) < 2 THEN name
            WHEN len(words) > 2 THEN words[1] || left(words[2], 1) || left(words[3], 1)
            WHEN length(words[2]) = 1 THEN words[1] || words[2]
            ELSE words[1] || left(words[2], 1) || right(words[2], 1) END AS login_base
FROM (SELECT id, trim(description, ' ') AS name, regexp_extract_all(description, '[^ ]+') AS words FROM persons)
