WITH last_orders AS (
    SELECT customer_id, order_id AS last_order_id, order_date AS last_order_date
    FROM warehouse_orders
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_hour DESC, order_id DESC) = 1
)
SELECT customer_id, city,
    row_number() OVER (PARTITION BY city ORDER BY lifetime_value_score DESC, customer_id) AS place,
    lifetime_value_score, last_order_id, last_order_date
FROM warehouse_customers LEFT JOIN last_orders USING (customer_id)
QUALIFY place <= 3
