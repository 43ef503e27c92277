-- The accounts of each department's active staff.
SELECT id, san, member_dn FROM {{staff_accounts}} WHERE kind = 'department'
