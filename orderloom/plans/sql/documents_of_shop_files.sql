-- The well-formed records of each shop's preferred order file, as order documents with a shop_id.
WITH records AS (
    SELECT shop_id, file_path, record_index, json_extract(record, '$.products[*]') AS lines
    FROM {{file_records}} SEMI JOIN (FROM {{preferred_source_scan}} WHERE source_choice = 'auto') USING (file_path)
)
SELECT shop_id, record_index AS seq, order_id, order_timestamp, shipping_cost,
    struct_pack(id := customer_id, name := full_name, email, city, signup_date) AS customer,
    [{
        id: try_cast(trunc(try_cast(line ->> 'id' AS DECIMAL(38, 18))) AS BIGINT),
        category: (line ->> 'category'),
        price: try_cast(line ->> 'price' AS DOUBLE),
        quantity: try_cast(trunc(try_cast(line ->> 'quantity' AS DECIMAL(38, 18))) AS BIGINT),
        discount: try_cast(line ->> 'discount' AS DOUBLE)
    } FOR line IN lines] AS products
FROM records JOIN {{parse_order_headers}} USING (file_path, record_index)
WHERE is_valid AND [
    amount FOR amount IN flatten([json_extract_string(line, ['price', 'discount']) FOR line IN lines])
    IF amount <> '' AND isfinite(try_cast(amount AS DOUBLE)) IS NOT TRUE
] = []
