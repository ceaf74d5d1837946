WITH counted AS (
    SELECT 'carts' AS table_name, count(*) AS row_count,
        count(COLUMNS(['seq', 'cart_id', 'user_id'])), count(*) FILTER (len(products) > 0) AS products
    FROM carts
    UNION ALL BY NAME
    SELECT 'shop_users' AS table_name, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (address))), count(address.city) AS "address.city"
    FROM shop_users
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count,
        count(COLUMNS(['seq', 'product_id', 'title', 'category'])),
        count(*) FILTER (isfinite(price)) AS price,
        count(*) FILTER (isfinite(discount_percentage)) AS discount_percentage
    FROM products
    UNION ALL BY NAME
    SELECT 'order_documents' AS table_name, count(*) AS row_count,
        count(COLUMNS(['seq', 'order_id', 'order_timestamp'])),
        count(customer.id) AS "customer.id", count(customer.name) AS "customer.name",
        count(customer.email) AS "customer.email", count(customer.city) AS "customer.city",
        count(customer.signup_date) AS "customer.signup_date",
        count(*) FILTER (len(products) > 0) AS products,
        count(payment_details.payment_method) AS "payment_details.payment_method",
        count(payment_details.payment_status) AS "payment_details.payment_status",
        count(payment_details.transaction_id) AS "payment_details.transaction_id",
        count(*) FILTER (isfinite(shipping_cost)) AS shipping_cost
    FROM order_documents
)
SELECT table_name, column_name, with_value, row_count,
    CASE
        WHEN row_count = 0 THEN 'empty_input'
        WHEN with_value = 0 THEN 'missing_column'
        WHEN with_value < row_count THEN 'sparse'
        ELSE 'complete'
    END AS finding
FROM counted UNPIVOT (with_value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
