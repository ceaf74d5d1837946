WITH customer_cells AS (
    FROM (SELECT customer_id AS row_id, batch_at, COLUMNS(* EXCLUDE (batch_at))::VARCHAR FROM staged_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_at))))
), order_cells AS (
    FROM (SELECT order_id AS row_id, batch_at, COLUMNS(* EXCLUDE (batch_at))::VARCHAR FROM staged_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_at))))
), cells AS (
    SELECT 'staged_customers' AS table_name, * FROM customer_cells UNION SELECT 'staged_orders', * FROM order_cells
), kinds(kind, names, size, places) AS (
    VALUES
        ('text', ['full_name', 'email_domain', 'city', 'dominant_category'], 255, 0),
        ('text', ['email'], 254, 0),
        ('text', ['customer_segment'], 10, 0),
        ('count', ['order_hour'], 32767, 0),
        ('count', ['customer_tenure_days', 'total_orders', 'total_items', 'order_complexity_score'], 2147483647, 0),
        ('amount', ['total_spent', 'avg_order_value'], 10000000000000000, 2),
        ('amount', ['gross_amount', 'total_discount_amount', 'net_amount', 'final_amount'], 10000000000000000, 2),
        ('amount', ['lifetime_value_score'], 100000, 2),
        ('amount', ['discount_ratio'], 10000, 4)
)
SELECT table_name, row_id, batch_at, column_name,
    CASE
        WHEN (cell IS NULL AND column_name <> 'city') OR (kind = 'amount' AND cell LIKE '%nan') THEN 'not_null'
        WHEN kind = 'text' AND length(cell) > size THEN 'too_long'
        WHEN kind = 'count' AND try_cast(cell AS BIGINT) < 0 THEN 'negative'
        WHEN kind = 'count' AND try_cast(cell AS BIGINT) > size THEN 'out_of_range'
        WHEN kind = 'amount' AND (
            abs(try_cast(cell AS DECIMAL(38, 15))) < size - CASE places WHEN 2 THEN 0.005 ELSE 0.00005 END
        ) IS NOT TRUE THEN 'out_of_range'
    END AS rule_name
FROM cells LEFT JOIN kinds ON list_contains(names, column_name)
WHERE rule_name IS NOT NULL
