WITH named AS (
    SELECT file_path, unnest(['carts', 'users', 'products']) AS source_name, shop_id, contents
    FROM {{opened_files}}
    WHERE dataset_name IN ('enriched_orders', 'synthetic_orders')
), traced AS (
    SELECT file_path, source_name, shop_id,
        CASE WHEN json_type(contents, '$.source_snapshot_paths.' || source_name) = 'VARCHAR'
            THEN json_extract_string(contents, '$.source_snapshot_paths.' || source_name) END AS source_path,
        (SELECT max(file_path) FROM snapshot_files AS f WHERE f.shop_id = named.shop_id AND dataset_name = source_name)
            AS latest_path
    FROM named
)
SELECT *,
    CASE
        WHEN source_path IS NULL THEN 'undeclared'
        WHEN source_path NOT IN (SELECT file_path FROM snapshot_files) THEN 'gone'
        WHEN source_path = latest_path THEN 'current'
        ELSE 'superseded'
    END AS lineage
FROM traced
