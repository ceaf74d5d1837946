WITH raw_files AS MATERIALIZED {{latest_snapshot}},
order_files AS MATERIALIZED (FROM {{preferred_source_scan}} WHERE source_choice = 'auto'),
inputs AS (
    SELECT shop_id, 'enrich' AS stage, file_path, outcome, record_count FROM raw_files
    UNION ALL
    SELECT shop_id, 'transform', file_path, outcome, record_count FROM order_files
), raw_records AS MATERIALIZED (
    SELECT shop_id, dataset_name, len(json_extract(record, '$.products[*]')) AS line_count,
        try_cast(trunc(try_cast(record ->> 'id' AS DECIMAL(38, 18))) AS BIGINT) AS id
    FROM {{file_records}} SEMI JOIN raw_files USING (file_path)
), lines AS MATERIALIZED (
    SELECT shop_id, line.* FROM {{parse_cart_lines}} AS line JOIN raw_files USING (file_path)
), catalogue AS MATERIALIZED (
    SELECT shop_id, entry.* FROM {{parse_catalog}} AS entry JOIN raw_files USING (file_path)
), priced AS (
    SELECT shop_id, cart_id, category,
        round_even(coalesce(lines.price, catalogue.price) * 100, 0) / 100 AS unit_price,
        round_even(coalesce(lines.discount_percentage, catalogue.discount_percentage) * 100, 0) / 100 AS discount,
        round_even(coalesce(total, unit_price * quantity) * 100, 0) / 100 AS gross,
        round_even(coalesce(discounted_total, gross * (1 - discount / 100)) * 100, 0) / 100 AS net
    FROM lines LEFT JOIN catalogue USING (shop_id, product_id)
),
shop_documents AS MATERIALIZED {{documents_of_shop_files}},
incoming_orders AS MATERIALIZED {{orders_of_documents}},
incoming_customers AS MATERIALIZED {{customers_of_documents}},
findings(shop_id, stage, outcome) AS MATERIALIZED (
    SELECT shop_id, stage, outcome FROM inputs WHERE outcome <> 'ok'
    UNION SELECT shop_id, stage, 'empty' FROM inputs WHERE record_count = 0
    UNION SELECT shop_id, stage, finding FROM inputs JOIN (
        SELECT file_path, finding FROM {{snapshot_field_coverage}}
        UNION SELECT file_path, finding FROM {{check_nested_fields}}
    ) USING (file_path) WHERE finding = 'missing_column'
    UNION SELECT shop_id, 'enrich', 'bad_record' FROM lines WHERE bad_fields <> ''
    UNION SELECT shop_id, 'enrich', 'bad_record' FROM catalogue WHERE bad_fields <> ''
    UNION SELECT shop_id, 'enrich', 'bad_record' FROM raw_records
        WHERE dataset_name = 'carts' AND coalesce(line_count, 0) = 0 OR dataset_name = 'users' AND id IS NULL
    UNION SELECT shop_id, 'enrich', 'duplicate_id' FROM raw_records
        WHERE dataset_name <> 'carts' GROUP BY shop_id, dataset_name, id HAVING count(id) > 1
    UNION SELECT shop_id, 'enrich', 'duplicate_id' FROM lines
        GROUP BY shop_id, cart_id HAVING count(DISTINCT user_id) > 1
    UNION SELECT shop_id, 'enrich', 'unknown_reference' FROM priced WHERE category IS NULL
    UNION SELECT shop_id, 'enrich', 'unknown_reference' FROM lines
        ANTI JOIN (SELECT shop_id, id AS user_id FROM raw_records WHERE dataset_name = 'users') USING (shop_id, user_id)
    UNION SELECT shop_id, 'transform', 'bad_record' FROM order_files LEFT JOIN {{accepted_documents}} USING (shop_id)
        GROUP BY shop_id, record_count HAVING count(seq) < record_count
    UNION SELECT shop_id, 'transform', 'no_orders' FROM order_files ANTI JOIN incoming_orders USING (shop_id)
    UNION SELECT shop_id, 'load', 'bad_record' FROM incoming_orders
        ANTI JOIN {{storable_orders}} USING (shop_id, order_id)
    UNION SELECT shop_id, 'load', 'bad_record' FROM incoming_customers
        ANTI JOIN {{storable_customers}} USING (shop_id, customer_id)
), candidates(shop_id, stage, outcome, order_count, net_amount_total) AS (
    SELECT *, NULL, NULL FROM findings
    UNION SELECT shop_id, 'load', 'skipped', NULL, NULL FROM findings WHERE stage = 'transform'
    UNION SELECT shop_id, 'enrich', 'done', count(DISTINCT cart_id), coalesce(sum(net) FILTER (gross IS NOT NULL), 0)
        FROM priced GROUP BY shop_id
    UNION SELECT shop_id, unnest(['transform', 'load']), 'done', count(*), sum(net_amount)
        FROM incoming_orders GROUP BY shop_id
)
SELECT * REPLACE (round(net_amount_total, 2) AS net_amount_total)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY shop_id, stage ORDER BY list_position([
    'skipped', 'missing', 'unreadable', 'empty', 'missing_column', 'bad_record', 'duplicate_id', 'unknown_reference',
    'no_orders', 'done'
], outcome)) = 1
