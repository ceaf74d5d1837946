WITH texts AS (
    SELECT file_path, record_index, record,
        nullif(record ->> 'price', '') AS price_text,
        try_cast(price_text AS DOUBLE) AS amount,
        try_cast(record ->> 'discountPercentage' AS DOUBLE) AS percentage
    FROM {{file_records}}
    WHERE dataset_name = 'products'
)
SELECT file_path, record_index,
    try_cast(trunc(try_cast(record ->> 'id' AS DECIMAL(38, 18))) AS BIGINT) AS product_id,
    record ->> 'title' AS title,
    record ->> 'category' AS category,
    CASE WHEN isfinite(amount) THEN amount END AS price,
    CASE WHEN isfinite(percentage) THEN percentage ELSE 0 END AS discount_percentage,
    concat_ws(',',
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN price_text IS NOT NULL AND price IS NULL THEN 'price' END
    ) AS bad_fields
FROM texts
