SELECT DISTINCT order_id, product_id
FROM (SELECT order_id, unnest(products).id AS product_id FROM order_documents)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
