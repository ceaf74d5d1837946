WITH submissions AS (
    SELECT DISTINCT order_id, customer.id AS customer_id, epoch_us(order_timestamp) AS micros,
        [[line.id, line.quantity] FOR line IN products] AS basket
    FROM order_documents
    WHERE list_bool_and([line.id IS NOT NULL AND line.quantity IS NOT NULL FOR line IN products])
)
SELECT later.order_id, customer_id, min(original.order_id) AS original_order_id
FROM submissions AS later JOIN submissions AS original USING (customer_id, basket)
WHERE original.order_id < later.order_id AND abs(later.micros - original.micros) <= 600000000
GROUP BY later.order_id, customer_id
