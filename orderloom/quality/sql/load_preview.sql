WITH matched AS (
    SELECT 'customers' AS table_name, to_json(merged) AS new_row, to_json(held) AS old_row
    FROM {{upsert_customers}} AS merged JOIN warehouse_customers AS held ON merged.customer_id = held.customer_id
    WHERE load_action <> 'kept'
    UNION ALL
    SELECT 'orders', to_json(merged), to_json(held)
    FROM {{upsert_orders}} AS merged JOIN warehouse_orders AS held ON merged.order_id = held.order_id
    WHERE load_action <> 'kept'
), names AS (
    SELECT 'customers' AS table_name, column_name FROM (DESCRIBE warehouse_customers) WHERE column_name <> 'customer_id'
    UNION ALL
    SELECT 'orders', column_name FROM (DESCRIBE warehouse_orders) WHERE column_name <> 'order_id'
)
SELECT table_name, column_name,
    count(*) FILTER ((new_row ->> column_name) IS DISTINCT FROM (old_row ->> column_name)) AS rows_changed,
    count(new_row) AS rows_matched
FROM names LEFT JOIN matched USING (table_name)
GROUP BY table_name, column_name
