SELECT * FROM order_documents WHERE order_id IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY order_id)
