SELECT file_path, record_index, dataset_name,
    array_to_string([name FOR name IN required IF NOT list_contains(json_keys(record), name)], ',') AS missing_keys
FROM {{file_records}}
WHERE dataset_name IN ('carts', 'users', 'products') AND missing_keys <> ''
