WITH placed AS (
    SELECT order_id, customer.id AS customer_id, order_timestamp
    FROM {{first_documents}}
    WHERE customer.id IS NOT NULL AND order_timestamp IS NOT NULL
), observed AS (
    SELECT DISTINCT customer_id, batch_at, customer_segment FROM staged_customers WHERE customer_segment IS NOT NULL
)
SELECT order_id, placed.customer_id, order_timestamp,
    coalesce(observed.customer_segment, held.customer_segment) AS customer_segment, batch_at AS segment_since
FROM placed
ASOF LEFT JOIN observed ON observed.customer_id = placed.customer_id AND order_timestamp >= batch_at
LEFT JOIN warehouse_customers AS held ON held.customer_id = placed.customer_id
