SELECT login AS account, row_number() OVER (ORDER BY min(roster_row)) AS position,
    first(trimmed(outlet_name) ORDER BY roster_row) AS first_outlet,
    list(roster_row ORDER BY roster_row) AS roster_rows, list(label ORDER BY roster_row) AS labels
FROM grab_outlets GROUP BY login
