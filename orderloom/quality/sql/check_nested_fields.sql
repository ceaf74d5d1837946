WITH fields AS (
    SELECT file_path, unnest(['products.id', 'products.quantity'] || CASE WHEN dataset_name = 'carts' THEN [] ELSE [
        'products.category', 'products.price', 'products.discount',
        'customer.id', 'customer.name', 'customer.email', 'customer.city', 'customer.signup_date'
    ] END) AS field_path
    FROM {{opened_files}}
    WHERE records IS NOT NULL AND dataset_name IN ('carts', 'enriched_orders', 'synthetic_orders')
), parents AS (
    FROM (
        SELECT file_path, 'customer' AS kind, record -> '$.customer' AS parent FROM {{file_records}}
        UNION ALL
        SELECT file_path, 'products', unnest(json_extract(record, '$.products[*]')) FROM {{file_records}}
    )
    WHERE json_type(parent) = 'OBJECT'
), members AS (
    SELECT fields.file_path, field_path, parent, json_type(parent, '$.' || split_part(field_path, '.', 2)) AS value_type
    FROM fields LEFT JOIN parents ON parents.file_path = fields.file_path AND kind = split_part(field_path, '.', 1)
)
SELECT file_path, field_path,
    count(parent) AS parent_count,
    count(value_type) AS with_key,
    count(nullif(value_type, 'NULL')) AS with_value,
    CASE
        WHEN parent_count = 0 THEN 'no_parents'
        WHEN with_key = 0 THEN 'missing_column'
        WHEN with_key < parent_count THEN 'sparse'
        ELSE 'complete'
    END AS finding
FROM members
GROUP BY file_path, field_path
