WITH RECURSIVE links AS (
    SELECT roster_row, unnest([
        'outlet ' || lower(cleaned(outlet_name)), 'store ' || cleaned(store_id), 'email ' || lower(cleaned(email)),
        'phone ' || contact_key_of(phone)
    ]) AS link
    FROM outlet_roster
), reached(roster_row, other) AS (
    SELECT roster_row, roster_row FROM outlet_roster
    UNION
    SELECT reached.roster_row, far.roster_row
    FROM reached JOIN links near ON near.roster_row = other JOIN links far ON far.link = near.link
)
SELECT reached.roster_row, min(other) AS group_row, count(*) AS group_rows,
    count(DISTINCT lower(cleaned(outlet_name))) AS group_outlets
FROM reached JOIN outlet_roster member ON member.roster_row = other GROUP BY 1
