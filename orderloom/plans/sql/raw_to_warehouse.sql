WITH shop_documents AS (SELECT 0 AS shop_id, order_id AS seq, * FROM {{upsample_orders}}),
incoming_customers AS {{customers_of_documents}},
incoming_orders AS {{orders_of_documents}},
held AS (SELECT customer_id, count(*) AS order_count FROM {{storable_orders}} GROUP BY customer_id)
SELECT * EXCLUDE (shop_id, order_count), coalesce(order_count, 0) AS orders_held
FROM {{storable_customers}} LEFT JOIN held USING (customer_id)
