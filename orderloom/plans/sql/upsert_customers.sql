WITH incoming_customers AS (FROM staged_customers),
winners AS (
    SELECT DISTINCT * EXCLUDE (batch_at)
    FROM {{storable_customers}}
    QUALIFY batch_at = max(batch_at) OVER (PARTITION BY customer_id)
)
SELECT *, 'inserted' AS load_action FROM winners ANTI JOIN warehouse_customers USING (customer_id)
UNION ALL
SELECT *, 'updated'
FROM (FROM winners EXCEPT FROM warehouse_customers) SEMI JOIN warehouse_customers USING (customer_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM winners INTERSECT FROM warehouse_customers)
UNION ALL
SELECT *, 'kept' FROM warehouse_customers ANTI JOIN winners USING (customer_id)
