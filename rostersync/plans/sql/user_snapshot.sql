-- The users at or under a top-level OU, with '' for an absent attribute.
SELECT coalesce(COLUMNS(*), '')
FROM (
    SELECT uname, san, mail, cn, display_name, given_name, sn, upn, distinguished_name
    FROM {{flat_entries}}
    WHERE is_user AND dn IN (SELECT dn FROM {{entry_ancestors}} WHERE ancestor IN {{top_level_ous}})
)
