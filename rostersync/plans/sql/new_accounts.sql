-- The new accounts, named by the counting rule.
SELECT * FROM {{counted_names}} SEMI JOIN {{persons_to_provision}} USING (id)
