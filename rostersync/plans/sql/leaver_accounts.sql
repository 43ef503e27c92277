-- The enabled accounts without an employed holder.
SELECT dn, a.san, max(leave_date) AS last_leave_date, (flags + 2)::TEXT AS new_flags, group_count
FROM {{listed_accounts}} a
JOIN person_san m ON lower(m.san) = lower(a.san)
LEFT JOIN employees USING (person_id)
WHERE flags & 2 = 0
GROUP BY dn, a.san, flags, group_count
HAVING count(*) FILTER (m.person_id IN (SELECT person_id FROM {{active_employments}})) = 0
