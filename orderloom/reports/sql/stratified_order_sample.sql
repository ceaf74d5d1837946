SELECT order_id, dominant_category, customer_id, final_amount, size / ceil(size / 100) AS sample_weight
FROM (SELECT *, count(*) OVER (PARTITION BY dominant_category) AS size FROM warehouse_orders)
QUALIFY row_number() OVER (PARTITION BY dominant_category ORDER BY md5('sample|' || order_id)[:8], order_id)
    <= ceil(size / 100)
