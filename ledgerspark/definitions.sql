-- What the checking statements in the sql folders share, in DuckDB's dialect.
-- The input tables must exist as views under their names. A macro uses only the macros above it.

CREATE MACRO trimmed(cell) AS regexp_replace(cell, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g');
CREATE MACRO folded(cell) AS lower(trimmed(cell));
CREATE MACRO is_blank(cell) AS coalesce(trimmed(cell), '') = '';
CREATE MACRO cleaned(cell) AS CASE WHEN folded(cell) NOT IN ('', '-', 'nan') THEN trimmed(cell) END;
CREATE MACRO is_open(cell) AS folded(cell) IS DISTINCT FROM 'cancelled';
CREATE MACRO says_cancelled(cell) AS regexp_matches(lower(coalesce(cell, '')), 'batal|cancel');

CREATE MACRO is_plain(cell) AS coalesce(regexp_full_match(cell, '[A-Za-z0-9-]+'), false);
CREATE MACRO is_punctuated(cell) AS coalesce(NOT regexp_full_match(cell, '[A-Za-z0-9]*'), false);
CREATE MACRO order_id_of(cell) AS nullif(regexp_replace(cleaned(cell), '\.0$', ''), '');
CREATE MACRO platform_of(cell) AS
CASE
    WHEN lower(cell) LIKE '%grab%' THEN 'GrabFood'
    WHEN lower(cell) LIKE '%shopee%' THEN 'ShopeeFood'
    WHEN lower(cell) LIKE '%go%' THEN 'GoFood'
END;
CREATE MACRO contact_key_of(cell) AS
CASE
    WHEN contains(cell, '@') THEN folded(cell)
    ELSE nullif(regexp_replace(regexp_replace(cell, '[^0-9]', '', 'g'), '^62', ''), '')
END;

CREATE MACRO plain_number(cell) AS
CASE WHEN regexp_full_match(trimmed(cell), '-?\d{1,12}(\.\d+)?') THEN TRY_CAST(trimmed(cell) AS DECIMAL(15, 2)) END;
CREATE MACRO grouped_number(cell) AS plain_number(regexp_replace(cell, '[.,]', '', 'g'))::BIGINT;
CREATE MACRO whole_part(cell) AS
CASE
    WHEN contains(cell, '.') AND contains(cell, ',') THEN split_part(cell, regexp_extract(cell, '.*([.,])', 1), 1)
    WHEN regexp_matches(cell, '[.,][^.,]{3}$') THEN cell
    ELSE regexp_extract(cell, '^(-?\d*)([.,]\d*)?$', 1)
END;
CREATE MACRO rupiah(cell) AS coalesce(grouped_number(whole_part(regexp_replace(cell, '[^0-9.,-]', '', 'g'))), 0);
CREATE MACRO dot_grouped(cell) AS if(cell < 0, '-', '') || replace(format('{:,}', abs(cell)::BIGINT), ',', '.');

CREATE MACRO iso_time(cell) AS
CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d (at \d\d:\d\d|\d\d:\d\d(:\d\d)?)') AND cell NOT LIKE '0000%'
    THEN try_strptime(replace(cell, ' at ', ' '), ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
END;
CREATE MACRO ledger_time(cell) AS
CASE
    WHEN regexp_full_match(folded(cell), '\d\d? [a-z]{3} \d{4} \d\d?:\d\d [ap]m')
        THEN try_strptime(folded(cell), '%d %b %Y %I:%M %p')
    ELSE iso_time(folded(cell))
END;
CREATE MACRO month_number(cell) AS
nullif(list_position(list_transform(
    ['jan(uari)?', 'feb(ruari)?', 'mar(et)?', 'apr(il)?', 'mei', 'juni?', 'juli?', 'agu(stus)?|ags|agt',
     'sep(t|tember)?', 'okt(ober)?', 'nov(ember)?', 'des(ember)?'],
    lambda spelling: regexp_full_match(cell, spelling)), true), 0);
CREATE MACRO order_time(cell) AS
CASE
    WHEN regexp_full_match(trimmed(cell), '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN try_strptime(trimmed(cell), '%d/%m/%Y %H:%M')
    WHEN regexp_full_match(folded(cell), '\d\d? [a-z]+ \d{4} \d\d?:\d\d') THEN try_strptime(
        regexp_replace(folded(cell), '[a-z]+', month_number(split_part(folded(cell), ' ', 2))::TEXT), '%d %m %Y %H:%M')
    ELSE iso_time(folded(cell))
END;
CREATE MACRO typed_date(cell) AS
CASE
    WHEN regexp_full_match(trimmed(cell), '\d\d?(-\d\d?-|/\d\d?/)\d{4}')
        THEN try_strptime(replace(trimmed(cell), '/', '-'), '%d-%m-%Y')::DATE
    WHEN regexp_full_match(trimmed(cell), '\d{4}(-\d\d?-|/\d\d?/)\d\d?')
        THEN try_strptime(replace(trimmed(cell), '/', '-'), '%Y-%m-%d')::DATE
END;
CREATE MACRO jakarta_time(cell) AS epoch_ms(cell) + INTERVAL 7 HOUR;
CREATE MACRO month_of(cell) AS date_trunc('month', cell)::DATE;
CREATE MACRO report_time(cell) AS strftime(cell, '%Y-%m-%d at %H:%M');

CREATE MACRO is_absent(cell) AS coalesce(json_type(cell), 'NULL') = 'NULL';
CREATE MACRO json_text(cell) AS CASE WHEN json_type(cell) = 'VARCHAR' THEN cell ->> '$' END;
CREATE MACRO json_digits(cell) AS CASE WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN cell ->> '$' END;
CREATE MACRO json_id(cell) AS coalesce(json_text(cell), json_digits(cell));
CREATE MACRO json_or_null(cell) AS CASE WHEN json_valid(cell) THEN cell::JSON END;
CREATE MACRO is_no_error(cell) AS is_absent(cell) OR json_digits(cell)::DOUBLE IS NOT DISTINCT FROM 0;

CREATE VIEW roster_rows AS
SELECT *,
    platform_of(app_label) AS platform,
    folded(status) IS NOT DISTINCT FROM 'live' AS live,
    coalesce(cleaned(second_username), cleaned(username)) AS login,
    contact_key_of(if(contains(email, '@'), email, phone)) AS contact_key,
    regexp_replace(
        cleaned(outlet_name) || if(is_blank(branch_name), '', '_' || trimmed(branch_name)), '[/\\]', '_', 'g'
    ) AS label
FROM outlet_roster;

CREATE VIEW grab_outlets AS
SELECT * FROM roster_rows WHERE live AND platform = 'GrabFood' AND login IS NOT NULL AND label IS NOT NULL;

CREATE VIEW gofood_outlets AS
SELECT trimmed(store_id) AS store_id, first(cleaned(outlet_name) ORDER BY roster_row) AS outlet_name
FROM roster_rows WHERE platform = 'GoFood' GROUP BY 1;

CREATE VIEW open_logins AS
SELECT * FROM portal_logins WHERE lower(coalesce(notes, '')) NOT LIKE '%restricted%';

CREATE VIEW typed_requests AS
SELECT *, typed_date(start_text) AS start_date, typed_date(end_text) AS end_date,
    coalesce(start_date <= end_date, false) AS valid,
    strftime(start_date, '%Y%m%d') || '_' || strftime(end_date, '%Y%m%d') AS stamp
FROM run_requests;

CREATE VIEW request_names AS
SELECT DISTINCT r.*, folded(piece) AS name
FROM typed_requests r, unnest(string_split(outlet_names, '|')) AS pieces(piece)
WHERE NOT is_blank(piece);

CREATE VIEW listed_files AS
WITH merchants AS (
    SELECT roster_row, cleaned(merchant_name) AS name FROM roster_rows WHERE live AND platform = 'ShopeeFood'
), described AS (
    SELECT *,
        regexp_replace(file_name, '\.[^.]*$', '') AS stem,
        list_transform(header_cells, lambda header: folded(header)) AS headers,
        CASE
            WHEN header_cells IS NULL THEN []
            WHEN feed IN ('grab', 'grab_vb') THEN ['Category', 'Created On', 'Long Order ID', 'Net Sales']
            WHEN feed = 'shopee' THEN ['Harga Makanan', 'Nilai Transaksi']
            ELSE []
        END AS required,
        (SELECT first(name ORDER BY length(name) DESC, roster_row) FROM merchants
         WHERE feed = 'shopee' AND starts_with(file_name, replace(name, ' ', '_') || '_')) AS merchant
    FROM export_files
)
SELECT *,
    regexp_replace(stem, '-\d\d$', '') AS base,
    regexp_matches(file_name, '^(0Master|MASTER|Master_|CUSTOM_|BASELINE_CUSTOM_|Merged_)')
        OR ends_with(stem, '_Analyzed') AS leftover,
    list_filter(required, lambda header: NOT list_contains(headers, lower(header))) AS missing_headers,
    header_cells IS NOT NULL AND NOT leftover AND len(missing_headers) = 0
        AND (feed <> 'shopee' OR merchant IS NOT NULL) AS accepted
FROM described;

CREATE VIEW ledger_lines AS
SELECT file_id, row_no,
    cleaned(account) AS account, cleaned(merchant_name) AS merchant_name, cleaned(merchant_id) AS merchant_id,
    cleaned(store_name) AS store_name, cleaned(store_id) AS store_id,
    ledger_time(l.updated_on) AS updated_on, ledger_time(l.created_on) AS created_on,
    ledger_time(coalesce(l.updated_on, l.created_on)) AS baseline_time,
    coalesce(folded(category), '') AS category, cleaned(l.status) AS status, is_open(l.status) AS open,
    cleaned(transaction_id) AS transaction_id, cleaned(long_order_id) AS long_order_id,
    plain_number(amount) AS amount, plain_number(discount_merchant_funded) AS discount_merchant_funded,
    plain_number(delivery_fee_discount_merchant_funded) AS delivery_fee_discount_merchant_funded,
    plain_number(net_sales) AS net_sales, plain_number(marketing_success_fee) AS marketing_success_fee,
    plain_number(order_commission) AS order_commission, plain_number(total) AS total
FROM grab_ledger l;

CREATE VIEW account_months AS
SELECT account, month_of(updated_on) AS month, coalesce(sum(net_sales), 0)::DECIMAL(25, 2) AS sales, count(*) AS orders
FROM ledger_lines WHERE account IS NOT NULL AND updated_on IS NOT NULL GROUP BY ALL;

CREATE VIEW order_lines AS
SELECT * REPLACE (
        rupiah(food_original_price) AS food_original_price, rupiah(item_discounts) AS item_discounts,
        rupiah(flash_sale_discount) AS flash_sale_discount, rupiah(surcharge_fee) AS surcharge_fee,
        rupiah(merchant_voucher_subsidy) AS merchant_voucher_subsidy,
        rupiah(platform_flash_sale_subsidy) AS platform_flash_sale_subsidy,
        rupiah(food_voucher_subsidy) AS food_voucher_subsidy, rupiah(food_direct_discount) AS food_direct_discount,
        rupiah(transaction_amount) AS transaction_amount, rupiah(checkout_murah_price) AS checkout_murah_price
    ),
    order_id_of(transaction_id) AS order_id, order_time(complete_time) AS completed_at
FROM shopee_orders;

CREATE VIEW accepted_orders AS
SELECT o.*, merchant, modified_at, range_start, range_end
FROM order_lines o JOIN listed_files USING (file_id) WHERE accepted AND feed = 'shopee';

CREATE VIEW countable_bookings AS
SELECT store_id, jakarta_time(time_ms)::DATE AS day,
    detail.status IS NOT DISTINCT FROM 'COMPLETED' AS completed,
    detail.restaurant_accepted_timestamp IS NOT NULL AS accepted,
    regexp_full_match(
        coalesce(detail.cancel_reason_code, ''),
        '([CDM]CU_)?PORTAL_MERCHANT_(OUT_OF_STOCK|CLOSED|WRONG_PRICE)|([CD]CU_)?PORTAL_MERCHANT_UNCONTACTABLE'
        || '|(MERCHANT_)?(HIGH_DEMAND|RESTAURANT_CLOSED)|(CUSTOMER|DRIVER|ITEMS|MERCHANT_ITEMS)_OUT_OF_STOCK'
        || '|MERCHANT_ACCEPTANCE_TIMEOUT|MERCHANT_OTHERS|CUSTOMER_STORE_IS_CLOSED|DRIVER_RESTAURANT_MART_CLOSED'
    ) AS cancelled
FROM gofood_bookings WHERE time_ms IS NOT NULL AND NOT is_blank(store_id) AND booking_id NOT LIKE 'FP%';

CREATE VIEW good_answers AS
WITH opened AS (
    SELECT * EXCLUDE (body),
        json_extract(json_or_null(body), if(metric = 'cancelled', '$.responses[4]', '$.responses[0]')) AS answer,
        row_number() OVER (
            PARTITION BY store_id, metric, range_start, range_end ORDER BY fetched_at DESC, response_id DESC
        ) = 1 AS is_current
    FROM gofood_responses
), lists AS (
    SELECT response_id, first(node.value ORDER BY node.id) AS buckets
    FROM opened, json_tree(answer) AS node WHERE node.key = 'buckets' AND node.type = 'ARRAY' GROUP BY 1
)
SELECT *, json_digits(answer -> '$.hits.total.value')::BIGINT AS total
FROM opened LEFT JOIN lists USING (response_id)
WHERE is_absent(answer -> 'error') AND json_digits(answer -> 'status')::DOUBLE = 200;

CREATE VIEW answer_buckets AS
WITH listed AS (
    SELECT response_id, metric, generate_subscripts(buckets -> '$[*]', 1) AS position,
        unnest(buckets -> '$[*]') AS bucket
    FROM good_answers
), opened AS (
    SELECT *, json_digits(bucket -> 'key')::BIGINT AS key_ms,
        list_filter(json_extract(bucket, '$.*'), lambda child: json_type(child) = 'OBJECT')[1] AS first_child
    FROM listed
)
SELECT response_id, position::INT AS position, key_ms, jakarta_time(key_ms)::DATE AS day,
    coalesce(json_digits(if(metric IN ('orders', 'cancelled'), bucket -> 'doc_count', first_child -> 'value')), '0')
        ::DOUBLE AS value
FROM opened WHERE key_ms <> 0;

CREATE VIEW counted_values AS
SELECT a.store_id, range_start, range_end, a.metric, day, value::VARCHAR::DECIMAL(38, 18) AS value
FROM good_answers a JOIN answer_buckets USING (response_id)
WHERE is_current AND day BETWEEN range_start AND range_end AND abs(value) < 2 ** 63
UNION ALL
SELECT store_id, range_start, range_end, metric, range_start + n::INT,
    total // (range_end - range_start + 1) + (n < total % (range_end - range_start + 1))::INT
FROM good_answers, unnest(range(range_end - range_start + 1)) AS offsets(n)
WHERE is_current AND metric = 'cancelled' AND total > 0 AND coalesce(json_array_length(buckets), 0) = 0;

CREATE VIEW store_days AS
WITH calendar AS (
    SELECT DISTINCT store_id, range_start, range_end, range_start + n::INT AS day
    FROM gofood_responses, unnest(range(range_end - range_start + 1)) AS offsets(n)
)
SELECT store_id, range_start, range_end, day,
    coalesce(sum(value) FILTER (metric = 'gross'), 0) AS gross,
    coalesce(sum(value) FILTER (metric = 'net'), 0) AS net,
    coalesce(sum(value) FILTER (metric = 'commission'), 0) AS commission,
    coalesce(sum(value) FILTER (metric = 'ads'), 0) AS ads,
    coalesce(sum(value) FILTER (metric = 'orders'), 0) AS orders,
    coalesce(sum(value) FILTER (metric = 'cancelled'), 0) AS cancelled
FROM calendar LEFT JOIN counted_values USING (store_id, range_start, range_end, day) GROUP BY ALL;

CREATE VIEW good_pages AS
SELECT * FROM (SELECT * EXCLUDE (body), json_or_null(body) AS page FROM portal_pages)
WHERE json_type(page) = 'OBJECT'
    AND is_no_error(page -> 'code') AND is_no_error(page -> 'errorCode') AND is_no_error(page -> 'error');

CREATE VIEW page_records AS
WITH listed AS (
    SELECT * EXCLUDE (page),
        CASE endpoint
            WHEN 'grab_transactions' THEN page -> '$.data.results[*]'
            WHEN 'gofood_stores' THEN page -> '$.hits[*]'
            WHEN 'order_exports' THEN page -> '$.data.reportInfoList[*]'
            WHEN 'wallet_exports' THEN page -> '$.data.task_list[*]'
            WHEN 'menus' THEN page -> '$.data.catalogs[*]'
            WHEN 'merchants' THEN page -> '$.data.selectMerchant.merchantList[*]'
            WHEN 'stores' THEN page -> '$.data.stores[*]'
            WHEN 'transactions' THEN page -> '$.data.list[*]'
            WHEN 'wallet_logs' THEN page -> '$.data.transaction_logs[*]'
            WHEN 'option_groups' THEN page -> '$.data.option_groups[*]'
            WHEN 'reviews' THEN page -> '$.data.reviews[*]'
        END AS records
    FROM good_pages
)
SELECT * EXCLUDE (records), generate_subscripts(records, 1)::INT AS position, unnest(records) AS record FROM listed;
