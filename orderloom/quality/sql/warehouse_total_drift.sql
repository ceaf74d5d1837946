SELECT customer_id, total_orders::BIGINT AS stored_orders, count(order_id) AS actual_orders,
    total_spent AS stored_spent,
    coalesce(sum(final_amount), 0)::DECIMAL(28, 2) AS actual_spent,
    (total_spent - actual_spent)::DECIMAL(29, 2) AS spent_gap
FROM warehouse_customers LEFT JOIN warehouse_orders USING (customer_id)
GROUP BY customer_id, total_orders, total_spent
HAVING stored_orders <> actual_orders OR stored_spent <> actual_spent
