SELECT 'customers' AS table_name, count(*) AS rows_held, coalesce(sum(total_spent), 0)::DECIMAL(28, 2) AS amount_held
FROM warehouse_customers
UNION ALL
SELECT 'orders', count(*), coalesce(sum(final_amount), 0)::DECIMAL(28, 2) FROM warehouse_orders
