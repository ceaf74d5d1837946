WITH counted(table_name, record_id, copies, versions, first_seq, last_seq) AS (
    SELECT 'carts', cart_id, count(*), count(DISTINCT (user_id, products)), min(seq), max(seq)
    FROM carts GROUP BY cart_id
    UNION ALL
    SELECT 'shop_users', user_id, count(*), count(DISTINCT (first_name, last_name, email, address)), min(seq), max(seq)
    FROM shop_users GROUP BY user_id
    UNION ALL
    SELECT 'products', product_id, count(*), count(DISTINCT (title, category, price, discount_percentage)),
        min(seq), max(seq)
    FROM products GROUP BY product_id
    UNION ALL
    SELECT 'order_documents', order_id, count(*),
        count(DISTINCT (order_timestamp, customer, products, payment_details, shipping_cost)), min(seq), max(seq)
    FROM order_documents GROUP BY order_id
)
SELECT * FROM counted WHERE record_id IS NOT NULL AND copies > 1
