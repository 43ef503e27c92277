-- The limits that proposed names break.
WITH named AS (FROM {{new_accounts}} WHERE display_name <> '')
SELECT id, 'login_too_long' AS rule_name, san AS val FROM named WHERE length(san) > 20
UNION ALL SELECT id, 'login_bad_character', san FROM named
          WHERE translate(san, '"/\[]:;|=,+*?<>', '') <> san OR regexp_matches(san, '[\x00-\x1f]')
UNION ALL SELECT id, 'login_ends_with_dot', san FROM named WHERE ends_with(san, '.')
UNION ALL SELECT id, 'cn_too_long', cn FROM named WHERE length(cn) > 64
UNION ALL SELECT id, 'suffix_overflow', cn FROM named WHERE ends_with(cn, '#')
