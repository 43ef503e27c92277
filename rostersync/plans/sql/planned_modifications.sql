-- The changes to existing groups.
SELECT * FROM {{sync_groups}} WHERE op <> 'add_entry'
