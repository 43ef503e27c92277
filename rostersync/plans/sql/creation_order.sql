-- The new accounts in order of login.
SELECT row_number() OVER (ORDER BY san NULLS LAST, id) AS seq, id, san FROM {{new_accounts}}
