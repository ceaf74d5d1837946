SELECT DISTINCT order_id, batch_at, customer_id,
    (SELECT min(batch_at) FROM staged_customers AS c WHERE c.customer_id = o.customer_id) AS customer_batch_at
FROM staged_orders AS o
WHERE customer_id NOT IN (SELECT customer_id FROM warehouse_customers)
    AND NOT EXISTS (FROM staged_customers AS c WHERE c.customer_id = o.customer_id AND c.batch_at <= o.batch_at)
