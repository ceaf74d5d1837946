WITH customer_totals AS (
    SELECT 0 AS shop_id, customer_id, count(*) AS total_orders, sum(final_amount)::VARCHAR::DOUBLE AS total_spent
    FROM warehouse_orders
    GROUP BY customer_id
)
SELECT scored.* EXCLUDE (shop_id), held.customer_segment AS stored_segment
FROM {{scores_of_totals}} AS scored LEFT JOIN warehouse_customers AS held USING (customer_id)
