WITH shops AS (
    SELECT shop_id,
        max(file_path) FILTER (dataset_name = 'synthetic_orders') AS synthetic,
        max(file_path) FILTER (dataset_name = 'enriched_orders') AS enriched
    FROM snapshot_files
    GROUP BY shop_id
), chosen AS (
    SELECT shop_id, unnest(['synthetic', 'enriched', 'auto']) AS source_choice,
        unnest([synthetic, enriched, coalesce(synthetic, enriched)]) AS file_path
    FROM shops
)
SELECT chosen.shop_id, source_choice, file_path,
    CASE WHEN file_path IS NULL THEN 'missing' WHEN records IS NULL THEN 'unreadable' ELSE 'ok' END AS outcome,
    CASE
        WHEN records IS NULL THEN NULL
        WHEN json_type(contents, '$.resource') = 'VARCHAR' THEN (contents ->> 'resource')
        ELSE 'orders'
    END AS resource_name,
    len(records) AS record_count
FROM chosen LEFT JOIN {{opened_files}} USING (file_path)
