WITH lines AS (SELECT seq, order_id, unnest(products) AS line FROM order_documents)
SELECT seq, order_id, 'null_order_id' AS reason FROM order_documents WHERE order_id IS NULL
UNION SELECT seq, order_id, 'null_order_timestamp' FROM order_documents WHERE order_timestamp IS NULL
UNION SELECT seq, order_id, 'null_customer_id' FROM order_documents WHERE customer.id IS NULL
UNION SELECT seq, order_id, 'null_signup_date' FROM order_documents WHERE customer.signup_date IS NULL
UNION SELECT seq, order_id, 'empty_basket' FROM order_documents WHERE coalesce(len(products), 0) = 0
UNION SELECT seq, order_id, 'bad_line' FROM lines WHERE line.id IS NULL OR line.quantity IS NULL
