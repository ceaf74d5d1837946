WITH texts AS (
    SELECT file_path, record_index, record,
        record ->> '$.order_timestamp' AS time_text,
        record ->> '$.customer.signup_date' AS date_text,
        nullif(record ->> '$.shipping_cost', '') AS shipping_text,
        try_cast(shipping_text AS DOUBLE) AS shipping
    FROM {{file_records}}
    WHERE dataset_name IN ('enriched_orders', 'synthetic_orders')
)
SELECT file_path, record_index,
    try_cast(trunc(try_cast(record ->> '$.order_id' AS DECIMAL(38, 18))) AS BIGINT) AS order_id,
    try_cast(trunc(try_cast(record ->> '$.customer.id' AS DECIMAL(38, 18))) AS BIGINT) AS customer_id,
    CASE
        WHEN regexp_full_match(time_text, '[\d-]{10}[T ][\d:.]+') THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match(time_text, '[\d-]{10}[T ][\d:.]+(Z|[+-][\d:]+)') THEN try_cast(time_text AS TIMESTAMPTZ)
    END AS order_timestamp,
    CASE WHEN isfinite(shipping) THEN round_even(shipping * 100, 0) / 100 END AS shipping_cost,
    regexp_replace(
        coalesce(record ->> '$.customer.name', ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ) AS full_name,
    lower(coalesce(record ->> '$.customer.email', '')) AS email,
    record ->> '$.customer.city' AS city,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE) END AS signup_date,
    order_id IS NOT NULL AND customer_id IS NOT NULL AND order_timestamp IS NOT NULL AND signup_date IS NOT NULL
        AND (shipping_text IS NULL OR shipping_cost IS NOT NULL) AS is_valid
FROM texts
