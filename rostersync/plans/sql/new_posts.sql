-- The groups that posts lack.
SELECT * EXCLUDE (kind) FROM {{new_groups}} WHERE kind = 'post'
