-- Every person's common name under the counting rule.
SELECT id, cn FROM {{counted_names}}
