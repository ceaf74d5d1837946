SELECT file_path, shop_id, dataset_name, len(records) AS record_count,
    CASE WHEN records IS NOT NULL AND json_type(contents, '$.record_count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(contents ->> 'record_count' AS BIGINT) END AS declared_count,
    CASE
        WHEN records IS NULL THEN 'unreadable'
        WHEN record_count = 0 THEN 'empty'
        WHEN declared_count <> record_count THEN 'miscounted'
        ELSE 'ok'
    END AS outcome,
    file_path = max(file_path) OVER (PARTITION BY shop_id, dataset_name) AS is_latest
FROM {{opened_files}}
