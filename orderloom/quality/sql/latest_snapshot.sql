WITH wanted AS (
    SELECT DISTINCT shop_id, unnest(['carts', 'users', 'products']) AS dataset_name FROM snapshot_files
), latest AS (
    SELECT *, count(*) OVER dataset - 1 AS older_files
    FROM {{opened_files}}
    WINDOW dataset AS (PARTITION BY shop_id, dataset_name)
    QUALIFY file_path = max(file_path) OVER dataset
)
SELECT shop_id, dataset_name, file_path, written_at,
    CASE WHEN file_path IS NULL THEN 'missing' WHEN records IS NULL THEN 'unreadable' ELSE 'ok' END AS outcome,
    len(records) AS record_count,
    coalesce(older_files, 0) AS older_files
FROM wanted LEFT JOIN latest USING (shop_id, dataset_name)
