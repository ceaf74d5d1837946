-- Every snapshot file with its JSON document and its list of records; either is null where there is none.
SELECT file_path, shop_id, dataset_name, written_at,
    CASE WHEN json_valid(file_text) THEN file_text::JSON END AS contents,
    CASE WHEN json_type(contents, '$.records') = 'ARRAY' THEN json_extract(contents, '$.records[*]') END AS records,
    CASE
        WHEN dataset_name = 'carts' THEN ['id', 'userId', 'products']
        WHEN dataset_name = 'users' THEN ['id', 'firstName', 'lastName', 'email']
        WHEN dataset_name = 'products' THEN ['id', 'title', 'category', 'price']
        WHEN dataset_name IN ('enriched_orders', 'synthetic_orders')
            THEN ['order_id', 'order_timestamp', 'customer', 'products', 'shipping_cost']
        ELSE []
    END AS required
FROM snapshot_files
