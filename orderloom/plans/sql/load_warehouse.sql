WITH incoming_customers AS {{customer_analytics}},
incoming_orders AS {{order_analytics}},
new_customers AS {{storable_customers}},
new_orders AS (
    FROM {{storable_orders}}
    WHERE customer_id IN (SELECT customer_id FROM new_customers UNION SELECT customer_id FROM warehouse_customers)
), merged AS (
    SELECT 'customers' AS table_name, fresh.total_spent AS new_amount, held.total_spent AS old_amount
    FROM new_customers AS fresh FULL JOIN warehouse_customers AS held USING (customer_id)
    UNION ALL
    SELECT 'orders', fresh.final_amount, held.final_amount
    FROM new_orders AS fresh FULL JOIN warehouse_orders AS held USING (order_id)
), offered AS (
    SELECT 'customers' AS table_name, count(*) AS incoming FROM incoming_customers
    UNION ALL
    SELECT 'orders', count(*) FROM incoming_orders
)
SELECT table_name,
    count(new_amount) FILTER (old_amount IS NULL) AS rows_inserted,
    count(new_amount) FILTER (old_amount IS NOT NULL) AS rows_updated,
    incoming - count(new_amount) AS rows_rejected,
    count(coalesce(new_amount, old_amount)) AS rows_held,
    coalesce(sum(coalesce(new_amount, old_amount)), 0)::DECIMAL(28, 2) AS amount_held
FROM offered LEFT JOIN merged USING (table_name)
GROUP BY table_name, incoming
