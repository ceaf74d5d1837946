WITH incoming_orders AS (FROM staged_orders),
winners AS (
    SELECT DISTINCT * EXCLUDE (batch_at)
    FROM {{storable_orders}}
    WHERE customer_id IN (SELECT customer_id FROM {{upsert_customers}})
    QUALIFY batch_at = max(batch_at) OVER (PARTITION BY order_id)
)
SELECT *, 'inserted' AS load_action FROM winners ANTI JOIN warehouse_orders USING (order_id)
UNION ALL
SELECT *, 'updated' FROM (FROM winners EXCEPT FROM warehouse_orders) SEMI JOIN warehouse_orders USING (order_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM winners INTERSECT FROM warehouse_orders)
UNION ALL
SELECT *, 'kept' FROM warehouse_orders ANTI JOIN winners USING (order_id)
