SELECT order_id, customer_id, order_date, final_amount, dominant_category
FROM warehouse_orders
ORDER BY order_id
LIMIT 10
