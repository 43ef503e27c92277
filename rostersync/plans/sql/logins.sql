-- Every person's login under the counting rule.
SELECT id, san FROM {{counted_names}}
