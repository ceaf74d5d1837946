WITH pages AS (
    FROM {{page_chains}}
    QUALIFY count(cause) OVER (PARTITION BY run_id, resource_name) = 0
), records AS (
    SELECT run_id, resource_name, page_skip + generate_subscripts(records, 1) - 1 AS record_index,
        unnest(records) AS record
    FROM pages
)
SELECT run_id, resource_name, record_index,
    try_cast(trunc(try_cast(record ->> 'id' AS DECIMAL(38, 18))) AS BIGINT) AS record_id,
    record::VARCHAR AS record_json
FROM records
