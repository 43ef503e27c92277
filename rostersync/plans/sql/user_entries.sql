-- The entries of the created accounts.
WITH proposed AS {{new_accounts}} SELECT * FROM {{account_values}}
