SELECT customer_id, total_orders, total_spent, avg_order_value, last_order_date, lifetime_value_score, customer_segment
FROM {{rescore_customers}}
JOIN (SELECT customer_id, max(order_date) AS last_order_date FROM warehouse_orders GROUP BY customer_id)
    USING (customer_id)
