-- The accounts of each post's active holders.
SELECT id, san, member_dn FROM {{staff_accounts}} WHERE kind = 'post'
