-- The outcome of every new account.
WITH proposed AS {{new_accounts}} SELECT id, cn, san, dn, outcome FROM {{account_outcomes}}
