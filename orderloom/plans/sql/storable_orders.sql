-- The rows of the enclosing query's incoming_orders that pass the warehouse's column rules, in its types.
WITH typed AS (
    SELECT * REPLACE (
        try_cast(order_hour AS SMALLINT) AS order_hour,
        try_cast(total_items AS INT) AS total_items,
        try_cast(gross_amount::VARCHAR AS DECIMAL(18, 2)) AS gross_amount,
        try_cast(total_discount_amount::VARCHAR AS DECIMAL(18, 2)) AS total_discount_amount,
        try_cast(net_amount::VARCHAR AS DECIMAL(18, 2)) AS net_amount,
        try_cast(final_amount::VARCHAR AS DECIMAL(18, 2)) AS final_amount,
        try_cast(discount_ratio::VARCHAR AS DECIMAL(8, 4)) AS discount_ratio,
        try_cast(order_complexity_score AS INT) AS order_complexity_score
    )
    FROM incoming_orders
)
SELECT * FROM typed
WHERE COLUMNS(*) IS NOT NULL AND length(dominant_category) <= 255
    AND order_hour >= 0 AND total_items >= 0 AND order_complexity_score >= 0
