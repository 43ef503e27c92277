-- The change set of a full run with unique names, whose membership step sees the entries just created.
WITH fresh_users AS MATERIALIZED {{user_snapshot}},
fresh_groups AS MATERIALIZED {{group_snapshot}},
user_values AS MATERIALIZED (
    WITH ad_users AS (FROM fresh_users), proposed AS (FROM {{name_parts}} JOIN {{unique_names}} USING (id))
    FROM {{account_values}}
),
made_users AS (SELECT id, val AS san, dn FROM user_values WHERE attr = 'samaccountname'),
made_groups AS MATERIALIZED (FROM {{provision_groups}} WHERE outcome = 'created'),
next_persons AS (SELECT san, person_id FROM person_san UNION ALL SELECT san, id FROM made_users),
next_units AS (FROM {{unit_logins}} UNION ALL SELECT kind, id, san FROM made_groups),
next_entries AS (
    SELECT dn, attrs FROM dir_entries UNION ALL SELECT dn, MAP {'objectclass': ['group']} FROM made_groups
),
next_members AS (FROM group_members WHERE lower(group_dn) NOT IN (SELECT lower(dn) FROM made_groups))
SELECT 1 AS phase, 'add_entry' AS op, dn, attr, val FROM user_values
UNION (WITH ad_groups AS (FROM fresh_groups) FROM {{group_entry_changes}})
UNION (
    WITH ad_users AS (SELECT san, distinguished_name FROM fresh_users UNION ALL SELECT san, dn FROM made_users),
    ad_groups AS (SELECT gname, san, dn FROM fresh_groups UNION ALL SELECT display_name, san, dn FROM made_groups),
    person_san AS (FROM next_persons),
    department_san AS (SELECT san, id AS department_id FROM next_units WHERE kind = 'department'),
    post_san AS (SELECT san, id AS post_id FROM next_units WHERE kind = 'post'),
    dir_entries AS (FROM next_entries),
    group_members AS (FROM next_members)
    FROM {{member_value_changes}}
)
