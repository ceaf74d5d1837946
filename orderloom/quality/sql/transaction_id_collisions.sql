SELECT payment_details.transaction_id AS transaction_id, count(*) AS order_count,
    count(DISTINCT customer.id) AS customer_count, min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM {{first_documents}}
WHERE payment_details.transaction_id <> ''
GROUP BY ALL
HAVING count(*) > 1
