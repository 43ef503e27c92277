-- The control flags of every account.
SELECT dn, flags, flags & 1 > 0 AS script, flags & 2 > 0 AS disabled, flags & 8 > 0 AS homedir_required,
       flags & 32 > 0 AS password_not_required, flags & 512 > 0 AS normal_account,
       flags & 65536 > 0 AS password_never_expires, flags & 524288 > 0 AS trusted_for_delegation,
       flags & 8388608 > 0 AS password_expired,
       flags - (flags & (1 + 2 + 8 + 32 + 512 + 65536 + 524288 + 8388608)) AS other_bits
FROM {{flat_entries}}
WHERE is_user
