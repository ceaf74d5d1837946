SELECT file_path, shop_id, dataset_name,
    CASE WHEN json_type(contents) = 'OBJECT' THEN 'no_records_list' ELSE 'invalid_json' END AS fault
FROM {{opened_files}}
WHERE records IS NULL
