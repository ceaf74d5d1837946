WITH records AS (
    SELECT run_id, resource_name, record_index, record_id, record_json::JSON AS record,
        CASE resource_name
            WHEN 'carts' THEN ['id', 'userId', 'products']
            WHEN 'users' THEN ['id', 'firstName', 'lastName', 'email']
            WHEN 'products' THEN ['id', 'title', 'category', 'price']
        END AS required
    FROM {{paged_api_scan}}
), inspected AS (
    SELECT *,
        array_to_string([name FOR name IN required IF NOT list_contains(json_keys(record), name)], ',') AS absent,
        regexp_replace((record -> '$.id')::VARCHAR, '\.0$', '') AS id_json
    FROM records
)
SELECT run_id, resource_name, record_index, 'missing_keys' AS fault, record_id, absent AS missing_keys,
    NULL::BIGINT AS first_index
FROM inspected
WHERE absent <> ''
UNION ALL
SELECT run_id, resource_name, record_index, 'duplicate_id', record_id, NULL,
    min(record_index) OVER (PARTITION BY run_id, resource_name, id_json) AS first_index
FROM inspected
WHERE id_json IS NOT NULL
QUALIFY record_index > first_index
