WITH lines AS (
    SELECT file_path, record_index, record,
        generate_subscripts(json_extract(record, '$.products[*]'), 1) - 1 AS line_index,
        unnest(json_extract(record, '$.products[*]')) AS line
    FROM {{file_records}}
    WHERE dataset_name = 'carts'
), typed AS (
    SELECT file_path, record_index, line_index,
        [
            try_cast(trunc(try_cast(value AS DECIMAL(38, 18))) AS BIGINT)
            FOR value IN json_extract_string(record, ['id', 'userId']) || json_extract_string(line, ['id', 'quantity'])
        ] AS integers,
        [
            CASE WHEN isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END
            FOR value IN json_extract_string(line, ['price', 'total', 'discountPercentage', 'discountedTotal'])
        ] AS numbers
    FROM lines
)
SELECT file_path, record_index, line_index,
    integers[1] AS cart_id, integers[2] AS user_id, integers[3] AS product_id, integers[4] AS quantity,
    numbers[1] AS price, numbers[2] AS total, numbers[3] AS discount_percentage, numbers[4] AS discounted_total,
    concat_ws(',',
        CASE WHEN cart_id IS NULL THEN 'cart_id' END,
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN quantity IS NULL THEN 'quantity' END
    ) AS bad_fields
FROM typed
