-- The sound rows of a relation shop_documents of the enclosing query: order documents with a shop_id.
SELECT *
FROM shop_documents
WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL
    AND customer.id IS NOT NULL AND customer.signup_date IS NOT NULL
    AND list_bool_and([line.id IS NOT NULL AND line.quantity IS NOT NULL FOR line IN products])
