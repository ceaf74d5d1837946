WITH steps AS (
    SELECT shop_id, file_path AS later, lag(file_path) OVER (PARTITION BY shop_id ORDER BY file_path) AS earlier
    FROM {{opened_files}}
    WHERE dataset_name = 'products' AND records IS NOT NULL
    QUALIFY earlier IS NOT NULL
), entries AS (
    SELECT file_path, try_cast(trunc(try_cast(record ->> 'id' AS DECIMAL(38, 18))) AS BIGINT) AS product_id,
        record ->> 'title' AS title, record ->> 'category' AS category,
        CASE WHEN isfinite(try_cast(record ->> 'price' AS DOUBLE)) THEN try_cast(record ->> 'price' AS DOUBLE) END
            AS price
    FROM {{file_records}}
    WHERE product_id IS NOT NULL
    QUALIFY record_index = min(record_index) OVER (PARTITION BY file_path, product_id)
), was AS (FROM steps JOIN entries ON file_path = earlier),
became AS (FROM steps JOIN entries ON file_path = later)
SELECT later AS file_path, product_id, shop_id,
    CASE WHEN was.file_path IS NULL THEN 'added' WHEN became.file_path IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    was.price AS old_price, became.price AS new_price, was.category AS old_category, became.category AS new_category
FROM was FULL JOIN became USING (shop_id, later, product_id)
WHERE change_type <> 'changed' OR was.title IS DISTINCT FROM became.title
    OR was.category IS DISTINCT FROM became.category OR was.price IS DISTINCT FROM became.price
