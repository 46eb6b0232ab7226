WITH latest AS (
    SELECT first(page_id ORDER BY fetched_at DESC, page_id DESC) AS page_id
    FROM good_pages WHERE endpoint = 'menus' AND NOT is_blank(store_id) GROUP BY store_id
), dishes AS (
    SELECT *, generate_subscripts(record -> '$.dishes[*]', 1) AS n, unnest(record -> '$.dishes[*]') AS dish
    FROM page_records JOIN latest USING (page_id)
)
SELECT store_id, position AS catalog_no, n::INT AS dish_no, page_id, json_text(record -> 'name') AS catalog_name,
    json_id(dish -> 'id') AS dish_id, json_text(dish -> 'name') AS dish_name,
    (json_digits(dish -> 'price')::DECIMAL(25, 5) * 0.00001)::DECIMAL(20, 5) AS price,
    CASE WHEN json_type(dish -> 'available') = 'BOOLEAN' THEN (dish ->> 'available') = 'true' END AS available
FROM dishes
