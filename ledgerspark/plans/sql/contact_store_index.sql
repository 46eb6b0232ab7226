WITH entries AS (
    SELECT DISTINCT roster_row, contact_key, outlet_name, branch_name,
        regexp_split_to_array(store_id, '[,;/\\|]') AS ids,
        unnest(['', coalesce(regexp_replace(folded(outlet_name), '[\p{Z}\t-\r\x{85}]+', ' ', 'g'), '')]) AS name_key
    FROM roster_rows WHERE live AND platform = 'GoFood' AND contact_key IS NOT NULL
), first_mentions AS (
    SELECT *, cleaned(piece) AS id
    FROM (SELECT *, unnest(ids) AS piece, generate_subscripts(ids, 1) AS place FROM entries) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_key, name_key, id ORDER BY roster_row, place) = 1
), stores AS (
    SELECT contact_key, name_key, list(id ORDER BY roster_row, place) AS ids,
        list(coalesce(trimmed(branch_name), '') ORDER BY roster_row, place) AS places
    FROM first_mentions GROUP BY 1, 2
), outlets AS (
    SELECT contact_key, name_key,
        first(trimmed(outlet_name) ORDER BY roster_row) FILTER (NOT is_blank(outlet_name)) AS outlet_name
    FROM entries GROUP BY 1, 2
)
SELECT outlets.*, coalesce(ids, []) AS store_ids, coalesce(places, []) AS branches
FROM outlets LEFT JOIN stores USING (contact_key, name_key)
