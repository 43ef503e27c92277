-- The outcome of every new group.
WITH candidates AS {{new_groups}} SELECT * FROM {{screened_candidates}}
