-- The groups that departments lack.
SELECT * EXCLUDE (kind) FROM {{new_groups}} WHERE kind = 'department'
