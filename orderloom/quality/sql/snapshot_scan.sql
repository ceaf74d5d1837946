SELECT file_path, record_index, dataset_name,
    try_cast(trunc(try_cast(
        json_extract_string(record, CASE WHEN dataset_name LIKE '%_orders' THEN '$.order_id' ELSE '$.id' END)
        AS DECIMAL(38, 18)
    )) AS BIGINT) AS record_id,
    record::VARCHAR AS record_json
FROM {{file_records}}
