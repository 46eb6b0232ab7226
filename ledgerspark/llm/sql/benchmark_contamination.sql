WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT DISTINCT item, least(len(words), 10) AS width, array_to_string(words[place:place + 9], ' ') AS run
    FROM split, unnest(range(1, greatest(len(words) - 8, 2))) AS places(place)
    WHERE item IS NOT NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest(list_transform(
            range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
        )) AS run
    FROM split, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM runs JOIN windows USING (width, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
