WITH texts AS (
    UNPIVOT outlet_roster ON COLUMNS(* EXCLUDE (roster_row)) INTO NAME column_name VALUE content
), found AS (
    SELECT roster_row, list_sort(list(DISTINCT column_name)) AS matched_columns,
        list_sort(list(DISTINCT term)) AS matched_terms
    FROM texts JOIN unnest(['kedai', 'café', 'not live']) AS terms(term) ON contains(lower(content), term) GROUP BY 1
)
SELECT roster_row, outlet_name, matched_columns, matched_terms FROM found JOIN outlet_roster USING (roster_row)
