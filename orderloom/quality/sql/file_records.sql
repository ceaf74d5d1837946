SELECT file_path, shop_id, dataset_name, required,
    generate_subscripts(records, 1) - 1 AS record_index, unnest(records) AS record
FROM {{opened_files}}
