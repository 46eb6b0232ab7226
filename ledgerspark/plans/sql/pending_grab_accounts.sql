WITH landed AS (
    SELECT DISTINCT range_start, range_end, unnest([stem, base]) AS label, true AS found
    FROM listed_files WHERE feed = 'grab'
), folders AS (
    SELECT DISTINCT range_start, range_end FROM landed
), expected AS (
    SELECT *, unnest((SELECT list(struct_pack(range_start, range_end)) FROM folders), recursive := true)
    FROM (SELECT DISTINCT login AS account, label FROM grab_outlets)
)
SELECT range_start, range_end, account, count(*) AS expected_labels,
    list(label ORDER BY label) FILTER (found IS NULL) AS missing_labels
FROM expected LEFT JOIN landed USING (range_start, range_end, label) GROUP BY ALL HAVING count(found) < count(*)
