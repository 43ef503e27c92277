-- Every value and member of the later export.
WITH dir_entries AS (FROM dir_entries_later), group_members AS (FROM group_members_later) FROM {{directory_facts}}
