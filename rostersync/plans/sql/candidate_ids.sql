-- The unmapped person ids with an active employment in an eligible post.
SELECT DISTINCT person_id AS id
FROM {{active_employments}}
WHERE person_id IS NOT NULL
  AND current_post_id IN (SELECT id FROM eligible_posts)
  AND person_id NOT IN (SELECT person_id FROM person_san)
