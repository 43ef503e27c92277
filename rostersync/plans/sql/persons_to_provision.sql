-- The persons who need an account.
SELECT id, description
FROM persons p
SEMI JOIN (SELECT * FROM {{active_employments}} SEMI JOIN eligible_posts ON current_post_id = id) e
       ON e.person_id = p.id
ANTI JOIN person_san m ON m.person_id = p.id
